"""DataFrame operators and Spark ML stages the jobs are composed of."""
