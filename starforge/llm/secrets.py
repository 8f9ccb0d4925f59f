"""Secrets in texts, told from examples that everyone copies by how many owners hold them.

Passwords and tokens assigned by name, access keys and long hexadecimal strings are always reported.
Other long strings that mix letters and digits may be keys as well, or may be sample values, test data
and file names. Counting settles it: over the whole corpus, the hash of each such string is counted by
distinct owners and repositories. One that several owners hold is a copied example; one that a single
owner holds looks live and is reported too. Only hashes are counted and joined, never the strings.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.lake import stored
from starforge.llm.texts import map_texts

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
MIXED = re.compile(r"[A-Za-z0-9+/_-]{20,}")

#: Kinds in the order in which spans that start together are listed; the last is reported by ownership.
KINDS = ("assign", "access", "hex", "mixed")

_SPANS = "array<struct<start: int, rank: int, end: int, value_start: int, digest: string>>"


def find_candidates(text: str) -> list[tuple[int, int, int, int, str]]:
    """(start, rank of its kind, end, start of the secret itself, hash of it) of each candidate, in order."""
    found = []
    lower = text.lower()
    if "token" in lower or "passw" in lower or "secret" in lower or "key" in lower:
        found += [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    long_words = [w for w in text.split() if len(w) >= 20]
    if any(map(HEX.search, long_words)):
        found += [(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)]
    if any(map(_looks_random, long_words)):
        taken = [(start, end) for start, _, end, _ in found]
        for m in MIXED.finditer(text):
            if _looks_random(m[0]) and not any(a < m.end() and m.start() < b for a, b in taken):
                found.append((m.start(), 3, m.end(), m.start()))
    return [(*f, hashlib.sha256(text[f[3] : f[2]].encode()).hexdigest()) for f in sorted(found)]


def _looks_random(word: str) -> bool:
    """Digits, small and capital letters, and a dozen different characters or more."""
    return (
        any("0" <= c <= "9" for c in word) and word.upper() != word and word.lower() != word and len(set(word)) >= 12
    )


def scan_secrets(
    df: DataFrame, owner: str, repository: str, wide: int = 3, text: str = "text"
) -> DataFrame:
    """`df` with `secrets` in place of the column `text`: an array of structs in order of their start.

    Each has kind, start, end (code points, end exclusive), value_start (where the secret itself begins),
    n_owners and n_repositories that hold it, and copied: whether that is `wide` owners or more. Of the
    kind "mixed" only those not copied are reported. A null owner counts as none. Null and empty texts
    have no secrets; every row stays. Columns named secrets, found or row are replaced.
    """
    others = [c for c in df.columns if c not in (text, "secrets", "found", "row")]

    def run(batch: pa.RecordBatch) -> list:
        found = [
            [dict(zip(("start", "rank", "end", "value_start", "digest"), f)) for f in find_candidates(t or "")]
            for t in batch.column(text).to_pylist()
        ]
        kind = pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("end", pa.int32()), ("value_start", pa.int32()), ("digest", pa.string())])
        return [*(batch.column(c) for c in others), pa.array(found, pa.list_(kind))]

    kinds = [f"`{c}` {df.schema[c].dataType.simpleString()}" for c in others]
    scanned = map_texts(df.select(*others, text), text, ", ".join([*kinds, f"found {_SPANS}"]), run)
    # Rows are numbered as they are stored, once, so that a lost executor cannot number them anew.
    rows = stored(scanned.withColumn("row", F.monotonically_increasing_id()), "candidates")
    each = rows.where(F.size("found") > 0).select(
        "row", F.col(owner).alias("owner"), F.col(repository).alias("repository"), F.inline("found")
    )
    held = stored(
        each.groupBy("digest").agg(
            F.count_distinct("owner").alias("n_owners"), F.count_distinct("repository").alias("n_repositories")
        ),
        "ownership",
    )
    judged = each.join(held, "digest").withColumn("copied", F.col("n_owners") >= wide)
    reported = judged.where((F.col("rank") < len(KINDS) - 1) | ~F.col("copied"))
    secret = F.struct("start", "rank", "end", "value_start", "n_owners", "n_repositories", "copied")
    names = F.array(*map(F.lit, KINDS))
    by_row = reported.groupBy("row").agg(F.sort_array(F.collect_list(secret)).alias("secrets"))
    named = F.transform(
        "secrets",
        lambda s: F.struct(
            F.get(names, s["rank"]).alias("kind"), *(s[c].alias(c) for c in ("start", "end", "value_start", "n_owners", "n_repositories", "copied"))
        ),
    )
    return rows.join(by_row.select("row", named.alias("secrets")), "row", "left").select(
        *others, F.coalesce("secrets", F.array().cast(_secrets_type())).alias("secrets")
    )


def _secrets_type() -> str:
    return (
        "array<struct<kind: string, start: int, end: int, value_start: int, n_owners: bigint, "
        "n_repositories: bigint, copied: boolean>>"
    )


def spans_text(secrets: Column) -> Column:
    """kind:start:end of each secret, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact_secrets(
    df: DataFrame, owner: str, repository: str, wide: int = 3, text: str = "text", mark: str = "[removed]"
) -> DataFrame:
    """`df` with each reported secret replaced by `mark` in the text; names before it stay.

    Rows without secrets, null texts included, stay as they are.
    """
    key = F.struct(F.xxhash64(text), F.col(repository), F.col(owner))
    keyed = df.withColumn("_text_key", key)
    found = scan_secrets(keyed.select("_text_key", owner, repository, text), owner, repository, wide, text)
    places = F.transform("secrets", lambda s: F.struct(s["value_start"].alias("a"), s["end"].alias("b")))
    spans = stored(
        found.where(F.size("secrets") > 0).groupBy("_text_key").agg(F.first(places).alias("_spans")), "secret-spans"
    )
    columns = df.columns
    joined = keyed.join(spans, "_text_key", "left").select(*columns, "_spans")

    def run(batch: pa.RecordBatch) -> list:
        out = []
        for content, places in zip(batch.column(text).to_pylist(), batch.column("_spans").to_pylist()):
            for a, b in reversed(_merged(places or [])):
                content = content[:a] + mark + content[b:]
            out.append(content)
        return [pa.array(out, pa.string()) if c == text else batch.column(c) for c in columns]

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    return map_texts(joined, text, schema, run)


def _merged(places: list[dict]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted((p["a"], p["b"]) for p in places):
        if out and a < out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out
