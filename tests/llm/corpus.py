"""Small document tables for the corpus operators' tests, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, label string"
WORDS = "alpha Beta gamma delta épée ähre zeta eta theta iota kappa lambda mu nu xi omikron pi rho sigma tau".split()


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def documents(spark, texts: dict):
    """One row per id; the extra column `label` clashes with names that operators use."""
    return spark.createDataFrame([(i, t, "en", None if i is None or i % 7 == 0 else f"s{i % 3}", len(t or ""), "x")
                                  for i, t in texts.items()], SCHEMA)
