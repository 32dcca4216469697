"""Content digests: a manifest of delivered files and an order-free table fingerprint.

* File digests are SHA-256 of each file's lines joined by newlines. SHA-256
  is a sequential chain, so each file is streamed through one task in line
  order (``repartition`` by file, ``sortWithinPartitions`` by line) and
  hashed incrementally: memory stays at one Arrow batch however large the
  file is. Line and byte counts are plain Spark aggregates.
* The table fingerprint hashes each row's canonical text with SHA-256 and
  adds fixed slices of the digests as exact decimals. Addition is
  commutative, so the result ignores row order, partitioning and file
  layout, while each copy of a repeated row still counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILE_KEYS = ["archive", "member"]
# Number of 15-hex-digit slices of each row digest that are summed.
DIGEST_SLICES = 4


def _hash_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    current = None
    digest = None
    first = True
    out = []
    for pdf in batches:
        for archive, member, line in zip(pdf["archive"], pdf["member"], pdf["line"]):
            key = (archive, member)
            if key != current:
                if current is not None:
                    out.append((*current, digest.hexdigest()))
                current, digest, first = key, hashlib.sha256(), True
            if not first:
                digest.update(b"\n")
            digest.update((line or "").encode("utf-8"))
            first = False
        if out:
            yield pd.DataFrame(out, columns=["archive", "member", "sha256"])
            out = []
    if current is not None:
        yield pd.DataFrame([(*current, digest.hexdigest())], columns=["archive", "member", "sha256"])


def member_manifest(lines: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per file: number of lines, UTF-8 byte size of the newline-joined content, and its SHA-256."""
    counts = lines.groupBy(*FILE_KEYS).agg(
        F.count(F.lit(1)).alias("n_lines"),
        (F.sum(F.octet_length(F.coalesce("line", F.lit("")))) + F.count(F.lit(1)) - 1).cast("bigint")
        .alias("n_bytes"))
    ordered = lines.select(*FILE_KEYS, "line_no", "line")
    ordered = (ordered.repartition(partitions, *FILE_KEYS) if partitions else ordered.repartition(*FILE_KEYS))
    ordered = ordered.sortWithinPartitions(*FILE_KEYS, "line_no").select(*FILE_KEYS, "line")
    digests = ordered.mapInPandas(_hash_files, "archive string, member string, sha256 string")
    return counts.join(digests, FILE_KEYS, "inner").select(*FILE_KEYS, "n_lines", "n_bytes", "sha256")


def canonical_row(df: DataFrame) -> Column:
    """Unambiguous text of a row: each value as its length and text, a null as a distinct marker."""
    parts = []
    for name in df.columns:
        v = F.col(f"`{name}`").cast("string")
        parts.append(F.when(v.isNull(), F.lit("~")).otherwise(F.concat(F.length(v).cast("string"), F.lit(":"), v)))
    return F.concat_ws("|", *parts)


def table_fingerprint(df: DataFrame) -> DataFrame:
    """(n_rows, fingerprint): a digest of the multiset of rows, independent of order and layout."""
    digest = F.sha2(canonical_row(df), 256)
    slices = [F.conv(F.substring(digest, 1 + 15 * i, 15), 16, 10).cast("decimal(38,0)") for i in range(DIGEST_SLICES)]
    agg = df.select(*[s.alias(f"_s{i}") for i, s in enumerate(slices)]).agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.sum(f"_s{i}").alias(f"_t{i}") for i in range(DIGEST_SLICES)])
    text = F.concat_ws("|", F.col("n_rows").cast("string"),
                       *[F.coalesce(F.col(f"_t{i}").cast("string"), F.lit("0")) for i in range(DIGEST_SLICES)])
    return agg.select("n_rows", F.sha2(text, 256).alias("fingerprint"))
