"""Secrets in texts: known formats, and random strings found by token efficiency.

Ordinary writing takes few tokens of a trained vocabulary for its length;
random strings take many. A long string with few characters per token is
reported unless it is a digest or an identifier of a known kind.
"""

from __future__ import annotations

import base64
import os
import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.llm.words import slices

#: Formats that are secrets by themselves, with the group whose length counts and its least length.
FORMATS = {
    "assign": (re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                          re.IGNORECASE | re.ASCII), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 32),
}
KINDS = [*FORMATS, "random"]
#: What a text must hold to be searched for each kind; the searches themselves are slower.
HINTS = {
    "assign": r"(?i)password|passwd|secret|token|api_?key",
    "access": r"AKIA",
    "hex": r"[0-9a-f]{32}",
    "random": r"[A-Za-z0-9+/_=-]{20}",
}
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Digests (MD5, SHA-1, SHA-256, SHA-512), UUIDs and plain numbers.
KNOWN = re.compile(r"(?:(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64}|[0-9a-f]{128})"
                   r"|(?:[0-9A-F]{32}|[0-9A-F]{40}|[0-9A-F]{64}|[0-9A-F]{128})"
                   r"|[0-9A-Fa-f]{8}-(?:[0-9A-Fa-f]{4}-){3}[0-9A-Fa-f]{12}"
                   r"|[0-9=_/+-]+)")
#: Split pattern of the byte-level vocabulary.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _encoding(ranks: bytes):
    import tiktoken
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def _spans(text: str, kind: str, encoding, ratio: float) -> list[tuple[int, int]]:
    if kind != "random":
        pattern, group, least = FORMATS[kind]
        return [m.span() for m in pattern.finditer(text) if len(m.group(group)) >= least]
    return [m.span() for m in CANDIDATE.finditer(text) if not KNOWN.fullmatch(m.group())
            and len(m.group()) < ratio * len(encoding.encode_ordinary(m.group()))]


def find_secrets(docs: DataFrame, vocabulary_path: str, ratio: float = 2.0) -> DataFrame:
    """The columns of ``docs`` and ``secrets``, an array of kind, start and end.

    Positions count characters, with exclusive ends; spans are ordered by start,
    then kind (assign, access, hex, random). Spans of different kinds may
    overlap. ``ratio`` is the number of characters per token below which a
    string counts as random. A null or empty text has no secrets. Where ``docs``
    has a column ``secrets``, it is replaced.
    """
    with open(vocabulary_path, "rb") as f:
        ranks = f.read()
    docs = docs.withColumn("secrets", F.lit(None).cast("array<struct<kind: string, start: long, end: long>>"))
    names = docs.columns

    def scan(batches):
        encoding = _encoding(ranks)
        for part in slices(batches):
            texts = part.column("text")
            found: list[list] = [[] for _ in range(part.num_rows)]
            for kind in KINDS:
                likely = pc.indices_nonzero(pc.fill_null(pc.match_substring_regex(texts, HINTS[kind]), False))
                for i in likely.to_pylist():
                    found[i] += [(a, KINDS.index(kind), b) for a, b in _spans(texts[i].as_py(), kind, encoding, ratio)]
            column = pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(x)] for x in found], _ARROW)
            yield pa.RecordBatch.from_arrays([column if n == "secrets" else part.column(n) for n in names], names)

    return docs.mapInArrow(scan, docs.schema)


_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def masked(text: str | None, secrets: list[dict] | None, mark: str = "[secret]") -> str | None:
    """The text with a mark in place of each secret; overlapping ones share a mark."""
    if not text or not secrets:
        return text
    out, done, last = [], 0, -1
    for s in secrets:
        if s["start"] >= done or last < 0:
            out += [text[done:s["start"]], mark]
        done, last = max(done, s["end"]), s["start"]
    return "".join([*out, text[done:]])


def mask_secrets(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``docs`` with every secret in its texts replaced by a mark; no row goes."""
    found = find_secrets(docs, vocabulary_path)
    names = found.columns

    def mask(batches):
        for part in slices(batches):
            hit = pc.fill_null(pc.greater(pc.list_value_length(part.column("secrets")), 0), False)
            texts = part.column("text")
            if hit.true_count:
                rows = pc.indices_nonzero(hit)
                new = [masked(t, s) for t, s in zip(texts.take(rows).to_pylist(), part.column("secrets").take(rows).to_pylist())]
                texts = pc.replace_with_mask(texts, hit, pa.array(new, texts.type))
            yield pa.RecordBatch.from_arrays([texts if n == "text" else part.column(n) for n in names], names)

    return found.mapInArrow(mask, found.schema).select(*docs.columns)


def _listed(spans):
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def _is(kind: str):
    """A function that turns a span of another kind into null."""
    return lambda s: F.when(s["kind"] == kind, 1)


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets found in each document, by kind and place."""
    found = find_secrets(spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text"),
                         os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    spans = F.col("secrets")
    counts = [F.size(F.array_compact(F.transform(spans, _is(k)))).cast("long").alias(f"n_{k}") for k in KINDS]
    base = F.filter(spans, lambda s: s["kind"] != "random")
    return found.select("doc_id", *counts[:3], F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(spans).alias("spans"), counts[3])
