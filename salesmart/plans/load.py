"""The star load: clean, deduplicate, sample, upsert the dimensions, then append the facts.

The cleaned feed is read several times, so it should come from a written table, as `clean_lines`
gives it; it is not copied again. The deduplicated feed and the sample are written once to the
warehouse's staging folder and read back, so each is computed once and a lost executor rereads
shared files instead of rerunning the chain. Dimensions are
replaced (through staging) before any fact is written, and facts resolve their ids against the
dimension tables as stored, so no fact can refer to a missing dimension row.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from salesmart.functions.draws import DEFAULT_SEED
from salesmart.operators import dimensions as dims
from salesmart.operators.cleaning import clean_feed
from salesmart.operators.dedup import dedup_keep_first
from salesmart.operators.facts import drop_unresolved_facts, facts_through_keys, resolve_fact_keys
from salesmart.operators.quality import assert_keys_valid, key_violations
from salesmart.operators.sampling import (
    DEFAULT_MIN_ROWS, DRAW_RANK, SAMPLE_PART, load_order_key, representative_sample,
)
from salesmart.plans.concurrency import run_side_by_side
from salesmart.schemas import FACT_COLUMNS
from salesmart.sources.warehouse import Warehouse

STAGES = ["read", "deduplicated", "sampled", "written"]


def _counter(stage: str) -> Observation:
    return Observation(f"{stage}_{uuid.uuid4().hex[:8]}")


def _counted(df: DataFrame, obs: Observation) -> DataFrame:
    return df.observe(obs, F.count(F.lit(1)).alias("n_rows"))


@dataclass
class LoadResult:
    """What one load wrote: the first new transaction id and the rows counted at each stage."""

    first_transaction_id: int
    observations: dict[str, Observation] = field(default_factory=dict)
    malformed: Observation | None = None
    read: DataFrame | None = None

    def stage_counts(self) -> dict[str, int]:
        return {"read": self.read.count(), **{stage: int(obs.get["n_rows"]) for stage, obs in self.observations.items()}}

    def malformed_counts(self) -> dict[str, int]:
        """Per parsed column, the present cells that could not be read and were loaded as null."""
        return {c: int(n) for c, n in self.malformed.get.items()} if self.malformed else {}


def load_star(warehouse: Warehouse, clean: DataFrame, sample: bool = True, min_rows: int = DEFAULT_MIN_ROWS,
              seed: int = DEFAULT_SEED, on_conflict: str = "update", check_keys: bool = False) -> LoadResult:
    """Load a cleaned feed into the warehouse and return what was written.

    sample=True keeps the first row of every full stratum (sales_method, region, state,
    product_name), topped up with seeded rows to at least `min_rows`; sample=False loads every
    cleaned row. on_conflict="update" keeps one product row per name and gives known names the
    incoming price, and inserts only unknown locations; "append" adds one product and one location
    row per loaded row without merging, and facts take each key's latest id.
    Facts carry no natural key, so loading the same feed twice stores its facts twice.
    check_keys=True audits the primary and foreign keys of the dimensions and of the stored plus
    new facts before the facts are written, and raises instead of writing when any is broken.
    """
    if on_conflict not in ("update", "append"):
        raise ValueError("on_conflict must be 'update' or 'append'")
    obs = {stage: _counter(stage) for stage in STAGES[1:]}
    if sample:
        deduped = warehouse.stage("dedup", _counted(dedup_keep_first(clean), obs["deduplicated"]))
        rows = warehouse.stage("sample", _counted(representative_sample(clean, deduped, min_rows=min_rows,
                                                                         seed=seed), obs["sampled"]))
        load_order = load_order_key()
        retailer_rows = deduped.unionByName(rows.where(F.col(SAMPLE_PART) == 1).drop(SAMPLE_PART, DRAW_RANK))
    else:
        rows = clean
        load_order = F.col("src_order")
        retailer_rows = clean
        for stage in ("deduplicated", "sampled"):
            obs.pop(stage)

    retailer, product, location = (warehouse.read(t) for t in ("retailer", "product", "location"))

    def write_retailer() -> None:
        warehouse.replace("retailer", dims.retailer_insert_new(retailer, retailer_rows))

    def write_product() -> None:
        if on_conflict == "update":
            warehouse.replace("product", dims.product_upsert(product, dims.incoming_products(rows, load_order)))
        else:
            warehouse.append("product", dims.product_append_rows(product, rows, load_order))

    def write_location() -> None:
        if on_conflict == "update":
            warehouse.replace("location", dims.location_upsert(location, rows))
        else:
            warehouse.append("location", dims.location_append_rows(location, rows, load_order))

    # The three dimensions are independent of each other; all are written before any fact.
    run_side_by_side(write_retailer, write_product, write_location)

    stored_facts = warehouse.read("sales_transaction")
    first_id = stored_facts.select(F.coalesce(F.max("transaction_id"), F.lit(0)) + 1).first()[0]
    resolved = drop_unresolved_facts(resolve_fact_keys(
        rows, warehouse.read("retailer"), warehouse.read("product"), warehouse.read("location")))
    # src_order is unique within a load, so offsetting it past the stored maximum gives new,
    # increasing fact ids without another pass over the rows (gaps mark lines not loaded).
    facts = resolved.withColumn("transaction_id", F.lit(int(first_id) - 1) + F.col("src_order"))
    if check_keys:
        assert_keys_valid(key_violations(warehouse.read("retailer"), warehouse.read("product"),
                                         warehouse.read("location"),
                                         stored_facts.unionByName(facts.select(*FACT_COLUMNS))))
    warehouse.append("sales_transaction", _counted(facts.select(*FACT_COLUMNS), obs["written"]))
    return LoadResult(first_transaction_id=int(first_id), observations=obs, read=clean)


def load_feed(warehouse: Warehouse, ingested: DataFrame, strict: bool = False, **options) -> LoadResult:
    """Clean an ingested feed and load it (see `load_star` for the options).

    strict=True fails before any table is written when a present cell cannot be read;
    otherwise such cells load as null and their counts per column are gathered while the load
    runs (`LoadResult.malformed_counts`).
    """
    malformed = Observation(f"malformed_{uuid.uuid4().hex[:8]}")
    clean = clean_feed(ingested, on_error="raise" if strict else "null", observation=malformed)
    result = load_star(warehouse, warehouse.stage("feed_clean", clean), **options)
    result.malformed = malformed
    return result


def loaded_facts(warehouse: Warehouse, result: LoadResult) -> DataFrame:
    """The facts one load appended, with their ids (the filter reaches the Parquet scan)."""
    return warehouse.read("sales_transaction").where(F.col("transaction_id") >= result.first_transaction_id)


def loaded_facts_through_keys(warehouse: Warehouse, result: LoadResult) -> DataFrame:
    """The facts one load appended, read back through their keys."""
    return facts_through_keys(loaded_facts(warehouse, result), warehouse.read("retailer"),
                              warehouse.read("product"), warehouse.read("location"))


def fact_append(warehouse: Warehouse, new_facts: DataFrame) -> None:
    """Append a batch of sales to the fact table without any duplicate check."""
    warehouse.append("sales_transaction", new_facts)
