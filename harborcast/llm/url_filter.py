"""URL filtering by a sorted digest array.

A rule is a host and the start of a path, such as ``example.org/es/``; it fits
its host and all subdomains. The rules' 64-bit hashes form one sorted array,
followed by the rules' own strings, in a file that Spark ships to every
executor and each task maps into memory. A URL asks for every rule that could
fit it, all URLs of a batch by one binary search, and a hit counts only if the
stored string is the one asked for.

Defined results for odd rows: a null URL, or one without ``://``, has an empty
host and path and gets the default verdict; of equal rules, one that blocks
wins; repeated rows are judged alike; hosts may be of any length; an empty table gives no rows.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harborcast.llm.tables import table
from harborcast.session import delete_on_exit, scratch_path

#: Host and start of path, and what to do with it.
RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)


def build_filter(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> str:
    """Write the digest file of (rule, verdict) pairs and ship it; returns its name on the executors."""
    verdicts: dict[str, str] = {}
    for rule, verdict in rules:
        if "/" not in rule or verdict not in ("allow", "block"):
            raise ValueError(f"not a rule: {rule!r} {verdict!r}")
        verdicts[rule] = "block" if "block" in (verdict, verdicts.get(rule)) else "allow"
    listed = sorted((xxhash.xxh64_intdigest(r), r.encode(), v == "block") for r, v in verdicts.items())
    ends = np.cumsum([0, *(len(r) for _, r, _ in listed)], dtype=np.uint64)
    lengths = np.unique([len(r) - r.index("/") for r in verdicts]).astype(np.uint64)
    numbers = np.concatenate((np.array([len(listed), len(lengths)], np.uint64), lengths,
                              np.array([h for h, _, _ in listed], np.uint64), ends, np.array([b for _, _, b in listed], np.uint64)))
    path = scratch_path(spark, "url-filter") + f"-{uuid.uuid4().hex}.bin"
    system, place = fs.FileSystem.from_uri(path)
    system.create_dir(place.rsplit("/", 1)[0], recursive=True)
    with system.open_output_stream(place) as out:
        out.write(numbers.tobytes())
        out.write(b"".join(r for _, r, _ in listed))
    delete_on_exit(spark, path)
    spark.sparkContext.addFile(path)
    return path.rsplit("/", 1)[1]


class DigestArray:
    """A digest file mapped into memory."""

    def __init__(self, path: str) -> None:
        data = np.memmap(path, np.uint8, "r")
        n, kinds = (int(x) for x in data[:16].view(np.uint64))
        numbers = data[16:16 + 8 * (kinds + 3 * n + 1)].view(np.uint64)
        self.lengths = [int(x) for x in numbers[:kinds]]
        self.keys, self.ends, self.blocks = np.split(numbers[kinds:], [n, 2 * n + 1])
        self.text = data[16 + 8 * (kinds + 3 * n + 1):]

    def find(self, asked: list[str]) -> np.ndarray:
        """For each string its place in the array, or -1."""
        keys = np.fromiter((xxhash.xxh64_intdigest(a) for a in asked), np.uint64, len(asked))
        left, right = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, "right")
        found = np.full(len(asked), -1)
        for i in np.flatnonzero(right > left):
            for at in range(left[i], right[i]):
                if self.text[int(self.ends[at]):int(self.ends[at + 1])].tobytes() == asked[i].encode():
                    found[i] = at
        return found


@lru_cache(maxsize=4)
def _opened(name: str) -> DigestArray:
    return DigestArray(SparkFiles.get(name))


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], id_column: str = "page_id", url_column: str = "url",
               default: str = "allow") -> DataFrame:
    """(id, host, path, rule, verdict) of every URL; the longest rule that fits decides."""
    rules = list(rules)
    name = build_filter(pages.sparkSession, rules)
    longest = max((rule.index("/") for rule, _ in rules), default=0)
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col(url_column), F.lit(""))
    split = pages.select(F.col(id_column).alias("id"),
                         F.translate(F.regexp_extract(url, parts, 1), string.ascii_uppercase, string.ascii_lowercase).alias("host"),
                         F.regexp_extract(url, parts, 2).alias("path"))

    def run(batches):
        listed = _opened(name)
        for batch in batches:
            asked, owner = [], []
            for i, (host, path) in enumerate(zip(batch.column("host").to_pylist(), batch.column("path").to_pylist())):
                # Only as much of a host's end counts as the longest rule has.
                end = host[-longest - 1:]
                ends = [end[k + 1:] for k, c in enumerate(end) if c == "."] + [host] * (0 < len(host) <= longest)
                for suffix in ends:
                    for size in listed.lengths:
                        if size <= len(path):
                            asked.append(suffix + path[:size])
                            owner.append(i)
            found = listed.find(asked)
            rule, verdict = [None] * batch.num_rows, [default] * batch.num_rows
            for j in np.flatnonzero(found >= 0):
                i = owner[j]
                if rule[i] is None or len(asked[j]) > len(rule[i]):
                    rule[i], verdict[i] = asked[j], "block" if listed.blocks[found[j]] else "allow"
            yield pa.record_batch({"id": batch.column("id"), "host": batch.column("host"), "path": batch.column("path"),
                                   "rule": pa.array(rule, pa.string()), "verdict": pa.array(verdict, pa.string())})

    kind = split.schema["id"].dataType.simpleString()
    return split.mapInArrow(run, f"id {kind}, host string, path string, rule string, verdict string").withColumnRenamed("id", id_column)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages may be crawled, by host and path rules."""
    return judge_urls(table(spark, folder, "pages"), RULES)
