"""Allowing and blocking web addresses by rules in a sorted digest array.

A rule is a host and a path.  It fits the host and all its subdomains, where
the path starts with the rule's.  Rules are kept in one file: their sorted
64-bit digests, then their full text.  Tasks map the file into memory, look up
the digests of everything that could fit an address by binary search, and
compare the full text of what they find.
"""

from __future__ import annotations

import io
from collections.abc import Iterable
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import new_workspace

#: Every executor gets a copy of the rules, so there may not be more of them.
MAX_RULES = 20_000_000


class RuleIndex:
    """Rules (host + path) in a file that is mapped, not read."""

    def __init__(self, path: str):
        count = int(np.memmap(path, "<u8", "r", 0, 1)[0])
        at = 8
        part = lambda kind, begin: np.memmap(path, kind, "r", at + begin * count, count) if count else np.zeros(0, kind)
        self.digests, self.ends, self.allowed = part("<u8", 0), part("<u8", 8), part("u1", 16)
        self.text = np.memmap(path, "u1", "r", at + 17 * count)

    @staticmethod
    def to_bytes(rules: Iterable[tuple[str, str, bool]]) -> bytes:
        """``rules``: (host, path, allowed); of a rule given twice the last counts."""
        known = {(host.lower() + path).encode(): allowed for host, path, allowed in rules}
        order = sorted(known, key=lambda r: xxhash.xxh64_intdigest(r))
        out = io.BytesIO()
        out.write(np.array([len(order)], "<u8").tobytes())
        out.write(np.array([xxhash.xxh64_intdigest(r) for r in order], "<u8").tobytes())
        out.write(np.cumsum([len(r) for r in order]).astype("<u8").tobytes())
        out.write(np.array([known[r] for r in order], "u1").tobytes())
        out.write(b"".join(order) + b"\n")
        return out.getvalue()

    def find(self, texts: list[bytes]) -> np.ndarray:
        """For each text the number of the equal rule, or -1."""
        keys = np.fromiter(map(xxhash.xxh64_intdigest, texts), np.uint64, len(texts))
        found = np.full(len(texts), -1)
        at = np.searchsorted(self.digests, keys)
        for i in np.flatnonzero((at < len(self.digests)) & (self.digests[np.minimum(at, len(self.digests) - 1)] == keys)
                                if len(self.digests) else np.zeros(len(texts), bool)).tolist():
            k = int(at[i])
            while k < len(self.digests) and self.digests[k] == keys[i]:  # different rules may share a digest
                if self.rule(k) == texts[i]:
                    found[i] = k
                k += 1
        return found

    def rule(self, k: int) -> bytes:
        return self.text[int(self.ends[k - 1]) if k else 0:int(self.ends[k])].tobytes()


@cache
def _index(name: str) -> RuleIndex:
    return RuleIndex(SparkFiles.get(name))


def share_rules(spark: SparkSession, rules: Iterable[tuple[str, str, bool]]) -> str:
    """Write the index to the shared folder and have executors fetch it; returns its name."""
    data = RuleIndex.to_bytes(rules)
    folder = new_workspace(spark, "url-rules")
    name = folder.rsplit("/", 1)[1]
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    out = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(data))
    out.close()
    sc.addFile(f"{folder}/{name}")
    return name


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands after the first ``://`` up to ``/``, ``?`` or ``#`` (A-Z in lower case), and
    from there up to ``?`` or ``#``; both are empty for a null address or one without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, bool]], url_col: str = "url",
               allow_others: bool = True) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to ``pages``.

    The longest rule that fits decides (of equally long ones that with the
    longer host); ``rule`` is null and ``allow_others`` decides if none does.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MAX_RULES} fit")
    name = share_rules(pages.sparkSession, rules)
    lengths = sorted({len(path.encode()) for _, path, _ in rules})

    @F.arrow_udf("struct<rule: string, allowed: boolean>")
    def fitting(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        index = _index(name)
        tried, owner = [], []
        for i, (host, path) in enumerate(zip(hosts.to_pylist(), paths.to_pylist())):
            parts, start = host.encode(), path.encode()
            while True:
                tried += [parts + start[:n] for n in lengths if n <= len(start)]
                owner += [i] * (len(tried) - len(owner))
                _, dot, parts = parts.partition(b".")
                if not dot:
                    break
        best: dict[int, int] = {}
        found = index.find(tried)
        for k in np.flatnonzero(found >= 0).tolist():
            if owner[k] not in best or len(tried[k]) > len(tried[best[owner[k]]]):
                best[owner[k]] = k
        return pa.array([{"rule": tried[best[i]].decode(errors="replace"), "allowed": bool(index.allowed[found[best[i]]])}
                         if i in best else {"rule": None, "allowed": allow_others} for i in range(len(hosts))],
                        pa.struct([("rule", pa.string()), ("allowed", pa.bool_())]))

    host, path = host_and_path(F.col(url_col).cast("string"))
    return (pages.withColumns({"host": host, "path": path}).withColumn("_fit", fitting("host", "path"))
            .withColumns({"rule": F.col("_fit.rule"), "verdict": F.when(F.col("_fit.allowed"), "allow").otherwise("block")})
            .drop("_fit"))
