"""Allow or block URLs using host and path rules indexed in sorted arrays of 64-bit hashes.

Spark writes the index as uncompressed Arrow files. Tasks memory-map them, so all workers on a
machine share one copy and load only the pages that their binary searches access. Every hash
match is verified against the stored key, so hash collisions never affect a verdict.
"""

import math
import string
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from foldwise.llm.batches import annotate, spread
from foldwise.llm.expressions import column, null_to_empty
from foldwise.llm.files import write_file_atomically
from foldwise.sources.workspace import Workspace

VERDICTS = ("allow", "block")
# An index outside a mounted file system is copied to each executor's disk, up to this size.
MAX_DISTRIBUTED_INDEX_BYTES = 8 << 30

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_MANIFEST_DIR = "manifest"
_MANIFEST_SCHEMA = (
    "shard long, file string, bytes long, longest_key long, shards long, bits long"
)
# Must match the seed of Spark's xxhash64.
_SEED = 42


@dataclass(frozen=True)
class UrlIndex:
    """A persisted rule index, sharded by digest into files that are each sorted by digest.

    Each rule is keyed by its host and path. Each host also has an entry listing the path lengths
    of its rules, so a URL lookup probes only the prefixes that could match.
    """

    files: Mapping[int, str]
    shards: int
    digest_bits: int
    longest_key: int
    size: int

    @classmethod
    def build(
        cls,
        rules: DataFrame,
        index_dir: str | None = None,
        rules_per_shard: int = 1_000_000,
        digest_bits: int = 64,
    ) -> Self:
        """Index a table of `host`, `path` and `verdict` in a directory shared by all executors.

        A null path is treated as empty and matches every path. Rules with a null host or verdict
        are dropped. If duplicate rules have conflicting verdicts, `block` takes precedence.
        Lowering `digest_bits` causes more hash collisions but does not change any verdict.
        """
        workspace = Workspace(rules.sparkSession, index_dir)
        root = workspace.uri("")
        build_id = uuid.uuid4().hex
        num_shards = max(math.ceil(rules.count() / rules_per_shard), 1)

        def write_shard(entries: pa.Table) -> pa.Table:
            shard = entries["shard"][0].as_py()
            entries = entries.drop_columns("shard").sort_by("digest").combine_chunks()
            file_name = f"rules-{build_id}-{shard}.arrow"
            sink = pa.BufferOutputStream()
            with pa.ipc.new_file(sink, entries.schema) as writer:
                writer.write_table(entries)
            num_bytes = sink.tell()
            max_key_length = pc.max(pc.utf8_length(entries["key"])).as_py()
            write_file_atomically(f"{root}/{file_name}", sink.getvalue())
            manifest_row = {
                "shard": shard,
                "file": file_name,
                "bytes": num_bytes,
                "longest_key": max_key_length,
            }
            return pa.Table.from_pylist(
                [manifest_row | {"shards": num_shards, "bits": digest_bits}]
            )

        manifest = (
            _build_index_entries(rules)
            .withColumn("digest", F.shiftright(F.xxhash64("key"), 64 - digest_bits))
            .withColumn("shard", F.pmod("digest", F.lit(num_shards)))
            .groupBy("shard")
            .applyInArrow(write_shard, _MANIFEST_SCHEMA)
        )
        workspace.replace(_MANIFEST_DIR, manifest)
        return cls.open(rules.sparkSession, workspace.root)

    @classmethod
    def open(cls, spark: SparkSession, index_dir: str) -> Self:
        """Open the most recently built index in `index_dir`."""
        workspace = Workspace(spark, index_dir)
        root = workspace.uri("")
        manifest_rows = workspace.read(_MANIFEST_DIR, _MANIFEST_SCHEMA).collect()
        return cls(
            {row.shard: f"{root}/{row.file}" for row in manifest_rows},
            manifest_rows[0].shards if manifest_rows else 1,
            manifest_rows[0].bits if manifest_rows else 64,
            max((row.longest_key for row in manifest_rows), default=0),
            sum(row.bytes for row in manifest_rows),
        )


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?` or `#`; empty if none."""
    return _ascii_lower(F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Extract the path, up to `?` or `#`; empty if the URL is null or has no `://`."""
    return F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 2)


def apply_url_rules(
    pages: DataFrame, index: UrlIndex, default: str = "allow", url: str = "url"
) -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` to every row, without a shuffle.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The
    longest matching rule applies, with ties broken by the longer host. If no rule matches, as
    for a null or malformed URL, `rule` is null and the verdict is `default`. Duplicate rows get
    identical results, and existing columns with the output names are overwritten.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}")
    remote_uris = [uri for uri in index.files.values() if not uri.startswith("file:")]
    if remote_uris and index.size > MAX_DISTRIBUTED_INDEX_BYTES:
        raise ValueError(
            "the index is too large to copy; keep it on a mounted file system"
        )
    for uri in remote_uris:
        pages.sparkSession.sparkContext.addFile(uri)

    def match_batches(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        mapped_index = _MemoryMappedIndex(index)
        for host_paths in batches:
            matches = mapped_index.decide(host_paths.to_pylist())
            yield tuple(
                zip(*(match or (None, default) for match in matches), strict=True)
            )

    parsed_df = pages.withColumns(
        {"host": url_host(column(url)), "path": url_path(column(url))}
    )
    return annotate(
        parsed_df,
        F.concat("host", "path"),
        "rule string, verdict string",
        match_batches,
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _build_index_entries(rules: DataFrame) -> DataFrame:
    """Return one row per `key`, with a rule's `verdict`, a host's `path_lengths`, or both."""
    is_valid = (
        f"verdict IN {VERDICTS} AND host RLIKE '^[^/]+$' AND left(path, 1) IN ('', '/')"
    )
    error_expr = (
        "raise_error(concat('not a rule: ', to_json(struct(host, path, verdict))))"
    )
    return (
        rules.select(_ascii_lower(rules.host), null_to_empty(rules.path), "verdict")
        .toDF("host", "path", "verdict")
        .dropna()
        .selectExpr(
            f"""stack(2, concat(host, path), IF({is_valid}, verdict, {error_expr}), NULL,
                host, NULL, length(path)) AS (key, verdict, path_length)"""
        )
        .groupBy("key")
        .agg(
            F.max("verdict").alias("verdict"),
            F.sort_array(F.collect_set("path_length")).alias("path_lengths"),
        )
    )


class _MemoryMappedIndex:
    """A task-local, memory-mapped reader for a `UrlIndex`."""

    def __init__(self, index: UrlIndex) -> None:
        self._index = index
        self._shards = {
            shard: pa.ipc.open_file(pa.memory_map(_local_path(uri))).get_batch(0)
            for shard, uri in index.files.items()
        }

    def decide(self, host_paths: Sequence[str]) -> list[tuple[str, str] | None]:
        """Return the longest matching rule and its verdict, or None, for each host+path string."""
        hosts = [host_path.partition("/")[0] for host_path in host_paths]
        domains_by_host = {host: self._domains(host) for host in set(hosts)}
        path_lengths = self._look_up(
            {domain for domains in domains_by_host.values() for domain in domains},
            "path_lengths",
        )
        candidate_keys = [
            [
                host_path[len(host) - len(domain) : len(host) + length]
                for domain in domains_by_host[host]
                for length in path_lengths.get(domain, ())
                if len(host) + length <= len(host_path)
            ]
            for host_path, host in zip(host_paths, hosts, strict=True)
        ]
        verdicts = self._look_up(
            {key for keys in candidate_keys for key in keys}, "verdict"
        )
        matched_rules = (
            max(filter(verdicts.get, keys), key=len, default=None)
            for keys in candidate_keys
        )
        return [rule and (rule, verdicts[rule]) for rule in matched_rules]

    def _domains(self, host: str) -> list[str]:
        """Return the host and its parent domains, longest first, up to the maximum key length."""
        min_offset = max(len(host) - self._index.longest_key, 0)
        return [
            host[i:]
            for i in range(min_offset, len(host))
            if i == 0 or host[i - 1] == "."
        ]

    def _look_up(self, keys: set[str], field: str) -> dict:
        """Map each key found in the index to its value for `field`."""
        lookup_keys = pa.array(list(keys), pa.string())
        hashes = np.fromiter(
            (xxh64_intdigest(key.encode(), _SEED) for key in keys), np.uint64
        )
        digests = hashes.view(np.int64) >> (64 - self._index.digest_bits)
        shard_ids = digests % self._index.shards
        results = {}
        for shard, entries in self._shards.items():
            probes = np.flatnonzero(shard_ids == shard)
            stored_digests = entries["digest"].to_numpy()
            starts = np.searchsorted(stored_digests, digests[probes], "left")
            probe_idx, offsets = spread(
                np.searchsorted(stored_digests, digests[probes], "right") - starts
            )
            hits = entries.select(["key", field]).take(starts[probe_idx] + offsets)
            hits = hits.filter(
                pc.equal(hits["key"], lookup_keys.take(probes[probe_idx]))
            )
            results.update(
                zip(hits["key"].to_pylist(), hits[field].to_pylist(), strict=True)
            )
        return results


def _local_path(uri: str) -> str:
    if uri.startswith("file:"):
        return fs.FileSystem.from_uri(uri)[1]
    return SparkFiles.get(uri.rpartition("/")[2])
