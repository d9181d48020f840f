"""Intermediate tables, and set membership tests that do not shuffle the tested rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsieve.session import read_table, table_path, work_path

BLOCK_BITS = 4096
MAX_FILTER_BITS = 1 << 30


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared working folder and read it back, so that lost executors never force it to be computed again."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_stream(spark: SparkSession, data_dir: str, table: str, batches: int) -> DataFrame:
    """One table of a data folder as a file stream that takes about ``batches`` micro-batches.

    The table is a folder of part files or a single file; streams read folders
    only, so a single file is picked from the data folder by its name.
    """
    found = read_table(spark, data_dir, table)
    files = found.inputFiles()
    path, name = table_path(data_dir, table), table_path("", table).lstrip("/")
    reader = spark.readStream.schema(found.schema).option("maxFilesPerTrigger", max(1, -(-len(files) // batches)))
    if any(file.rpartition("/")[2] == name for file in files):
        return reader.option("pathGlobFilter", name).parquet(data_dir)
    return reader.parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores in front as it takes for ``df`` to have no such column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def numbered_rows(df: DataFrame) -> tuple[DataFrame, str]:
    """``df`` written once with a column that numbers its rows, and that column's name.

    Rows can thus be told apart though they repeat an id, have none, or are
    equal.  The numbers are stored, as they would change with the way Spark
    splits the table.
    """
    name = unused(df, "row")
    return written(df.withColumn(name, F.monotonically_increasing_id()), "numbered-rows"), name


def filter_blocks(n_keys: int) -> int:
    """Blocks of a Bloom filter with 16 bits a key, at most 128 MB; beyond that it only lets more rows through."""
    return max(1, min(16 * n_keys, MAX_FILTER_BITS) // BLOCK_BITS)


def _cells(key: Column, blocks: int) -> tuple[Column, Column]:
    """Block of a key's hash, and its two bit positions in the block."""
    h = F.xxhash64(key)
    first = F.shiftrightunsigned(h, 52).cast("int")
    second = F.shiftrightunsigned(h, 40).bitwiseAND(F.lit(BLOCK_BITS - 1)).cast("int")
    return F.pmod(h.bitwiseAND(F.lit((1 << 40) - 1)), F.lit(blocks)), F.array(first, second)


def bloom_filter(keys: DataFrame, blocks: int, least: int = 1) -> DataFrame:
    """Bloom filter of the one column of ``keys``, as rows (block, words): 64 words of 64 bits.

    A bit is set where at least ``least`` rows fall; with 2, the filter holds
    the keys that may occur more than once.  Rows are counted before they are
    shuffled, so a frequent key costs two small rows per task.
    """
    block, bits = _cells(keys[keys.columns[0]], blocks)
    cells = keys.select(block.alias("block"), F.explode(bits).alias("bit"))
    if least > 1:
        cells = cells.groupBy("block", "bit").count().where(F.col("count") >= least)
    word = F.shiftright("bit", 6)
    mask = F.expr("shiftleft(1L, bit & 63)")
    words = cells.groupBy("block", word.alias("word")).agg(F.bit_or(mask).alias("mask"))
    by_word = F.map_from_entries(F.collect_list(F.struct("word", "mask")))
    return words.groupBy("block").agg(by_word.alias("by_word")).select(
        F.col("block").alias("_block"),
        F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.coalesce(F.col("by_word")[i], F.lit(0))).alias("_words"),
    )


def with_membership(df: DataFrame, key: Column, bloom: DataFrame, blocks: int, name: str) -> DataFrame:
    """Add a boolean column: false where ``key`` is surely not in the filter.

    The filter has a bounded size, so it is broadcast and ``df`` stays where it is.
    """
    at, bits, own, words = (unused(df, column) for column in ("at", "bits", "block", "words"))
    block, positions = _cells(key, blocks)
    bloom = bloom.select(F.col("_block").alias(own), F.col("_words").alias(words))
    tested = df.withColumns({at: block, bits: positions}).join(F.broadcast(bloom), F.col(at) == F.col(own), "left")
    held = F.lit(True)
    for i in (0, 1):
        bit = F.col(bits)[i]
        held = held & (F.getbit(F.col(words)[F.shiftright(bit, 6)], bit.bitwiseAND(F.lit(63))) == 1)
    return tested.select(*df.columns, F.coalesce(held, F.lit(False)).alias(name))


def without_ids(df: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """Rows of ``df`` whose ``id_col`` is not in the one column of ``ids``.

    Rows that a Bloom filter clears pass straight through; only the others are
    shuffled and compared exactly.  Rows with a null id stay.
    """
    ids = ids.select(F.col(ids.columns[0]).alias(id_col))
    blocks = filter_blocks(ids.count())
    listed = unused(df, "listed")
    marked = with_membership(df, F.col(id_col), bloom_filter(ids, blocks), blocks, listed)
    clear = marked.where(~F.col(listed)).drop(listed)
    return clear.unionByName(marked.where(listed).drop(listed).join(ids, id_col, "left_anti"))


def with_ids(df: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """Rows of ``df`` whose ``id_col`` may be in the one column of ``ids``: all that are, and few others."""
    blocks = filter_blocks(ids.count())
    listed = unused(df, "listed")
    return with_membership(df, F.col(id_col), bloom_filter(ids, blocks), blocks, listed).where(listed).drop(listed)
