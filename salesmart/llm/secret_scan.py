"""Secrets in documents, told apart by who holds them.

Candidates are found by pattern in every whole text. Their hashes are then counted over the whole
corpus: a value that many owners hold in many different texts is a copied example, while one that
stays with few owners, or in copies of few texts, looks like a live credential.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import materialize, merged_ranges

# Base kinds in their order: pattern, group that holds the value, and its least length.
BASE_KINDS = {
    "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
# Further kinds whose form alone marks a credential: private keys, signed web tokens, prefixed service tokens.
MORE_KINDS = {
    "private_key": (r"-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]+-----END [A-Z ]*PRIVATE KEY-----", 0, 64),
    "signed_token": (r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 30),
    "service_token": (r"(?:gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_)[A-Za-z0-9_-]{16,}", 0, 20),
}
KINDS = {**BASE_KINDS, **MORE_KINDS}
# A value counts as copied when at least this many owners and this many repositories hold it. A live
# key may leak to a few places, and a masked example costs less than a live key left readable.
COPIED_OWNERS = 5
COPIED_REPOSITORIES = 5
MASK = "[secret]"

_CANDIDATES = "array<struct<start: int, rank: int, kind: string, stop: int, value_start: int, hash: string>>"
# Only ASCII letters match in either case. Long runs are found directly: a run below the least
# length can't hold a match, so nothing is lost by asking for the length in the pattern.
_PATTERNS = [(rank, kind, re.compile({"access": r"AKIA[A-Z0-9]{16,}", "hex": r"[0-9a-f]{24,}"}.get(kind, pattern),
                                     re.IGNORECASE | re.ASCII if kind == "assign" else 0), group, least)
             for rank, (kind, (pattern, group, least)) in enumerate(KINDS.items())]
_NAMES = ("passw", "secret", "token", "apikey", "api_key")


def text_candidates(text: str | None) -> list[dict]:
    """Every match in a text, by place, then in the order of KINDS; places count code points."""
    text = text or ""
    lowered = text.lower()
    named = any(name in lowered for name in _NAMES)
    found = []
    for rank, kind, pattern, group, least in _PATTERNS:
        if kind == "assign" and not named:
            continue
        for match in pattern.finditer(text):
            value = match[group]
            if len(value) >= least:
                found.append({"start": match.start(), "rank": rank, "kind": kind, "stop": match.end(),
                              "value_start": match.start(group), "hash": hashlib.sha256(value.encode("utf-8", "replace")).hexdigest()})
    return sorted(found, key=lambda c: (c["start"], c["rank"]))


def candidates(text: Column) -> Column:
    """All matches in a text column."""
    @F.pandas_udf(_CANDIDATES)
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_candidates(t) for t in texts])

    return of.asNondeterministic()(text)  # keeps Spark from running it once per use


def ownership(found: DataFrame) -> DataFrame:
    """Per candidate hash of `found` (hash, owner, repository): its distinct owners and repositories.

    Spark makes the values distinct before it counts them, so a hash that a third of the corpus
    repeats is spread over tasks. A null owner or repository counts as one of its own.
    """
    return found.groupBy("hash").agg(F.count_distinct(F.struct("owner")).alias("owners"),
                                     F.count_distinct(F.struct("repository")).alias("repositories"))


def find_secrets(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner: str = "source",
                 copied_owners: int = COPIED_OWNERS, copied_repositories: int = COPIED_REPOSITORIES) -> DataFrame:
    """Per document: its id, all `candidates`, and `live`, those not copied widely enough to be examples.

    All copies of one text are one repository, whoever owns them. Null and empty texts have no
    candidates. Rows with a null or repeated id are judged by their own text like all others.
    """
    found = materialize(_with_candidates(documents, text_col).select(
        F.col(id_col).alias("doc_id"), F.col(owner).alias("_owner"), _repository(text_col), "_candidates", "_number"), "secrets")
    return _judged(found, copied_owners, copied_repositories).select("doc_id", F.col("_candidates").alias("candidates"),
                                                                     F.col("_live").alias("live"))


def _with_candidates(documents: DataFrame, text_col: str) -> DataFrame:
    """`documents` with their `_candidates`, and a `_number` for each row once this is written."""
    return documents.withColumns({"_candidates": candidates(F.col(text_col)), "_number": F.monotonically_increasing_id()})


def _repository(text_col: str) -> Column:
    """All copies of a text count as one repository."""
    return F.sha2(F.col(text_col), 256).alias("_repository")


def _judged(found: DataFrame, copied_owners: int, copied_repositories: int) -> DataFrame:
    """The written rows of `_with_candidates`, with `_owner` and `_repository`, and their `_live` candidates."""
    each = found.select("_number", F.col("_owner").alias("owner"), F.col("_repository").alias("repository"),
                        F.explode("_candidates.hash").alias("hash"))
    copied = materialize(ownership(each).where((F.col("owners") >= copied_owners)
                                               & (F.col("repositories") >= copied_repositories)), "secrets")
    by_row = materialize(each.join(copied, "hash").groupBy("_number").agg(F.collect_set("hash").alias("_copied")), "secrets")
    live = F.expr("filter(_candidates, c -> _copied is null or not array_contains(_copied, c.hash))")
    return found.join(by_row, "_number", "left").withColumn("_live", live)


def mask_secrets(documents: DataFrame, text_col: str = "text", owner: str = "source",
                 copied_owners: int = COPIED_OWNERS, copied_repositories: int = COPIED_REPOSITORIES) -> DataFrame:
    """All documents, with the values of live secrets replaced by a mask; other columns stay.

    Only the few documents with candidates are written and joined to what is known of them; all
    others are passed on where they are read.
    """
    split = materialize(_with_candidates(documents, text_col).where("size(_candidates) > 0")
                        .select("*", F.col(owner).alias("_owner"), _repository(text_col)), "secrets")
    ranges = F.reverse(merged_ranges("transform(_live, c -> named_struct('start', c.value_start, 'stop', c.stop))"))
    masked = F.expr(f"""aggregate(_ranges, `{text_col}`,
        (t, r) -> overlay(t placing '{MASK}' from r.start + 1 for r.stop - r.start))""")
    changed = _judged(split, copied_owners, copied_repositories).withColumn("_ranges", ranges).withColumn(text_col, masked)
    untouched = documents.where(F.size(candidates(F.col(text_col))) == 0)
    return untouched.unionByName(changed.select(documents.columns))
