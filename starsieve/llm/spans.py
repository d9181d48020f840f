"""Spans found in texts, and their digests."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsieve.llm.words import text_slices

SPAN = "array<struct<kind:string,start:int,end:int,base:boolean,score:double>>"
_SPAN = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_()), ("score", pa.float64())]))


def scan_texts(docs: DataFrame, find: Callable[[list[str]], list[list[tuple]]], id_col: str, text_col: str) -> DataFrame:
    """Per document: id and spans (kind, start, end, base, score), in code points, as ``find`` gives them for a list of texts."""
    source = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    kind = source.schema["_id"].dataType.simpleString()
    names = [field.name for field in _SPAN.value_type]

    def scan(batches):
        for batch in batches:
            for part in text_slices(batch, "_text"):
                found = find([t or "" for t in part.column("_text").to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column("_id"), pa.array([[dict(zip(names, span)) for span in spans] for spans in found], _SPAN)], ["_id", "spans"])

    return source.mapInArrow(scan, f"_id {kind}, spans {SPAN}").withColumnRenamed("_id", id_col)


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def base_spans(spans: Column) -> Column:
    return F.filter(spans, lambda s: s["base"])


def count_kind(spans: Column, kind: str) -> Column:
    """How many base spans are of a kind."""
    return F.size(F.filter(spans, lambda s: s["base"] & (s["kind"] == kind))).cast("long")
