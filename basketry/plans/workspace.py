"""Shared derived tables of one input folder.

Many jobs start from the same cleaned lines, product labels or modelling table.
A ``Workspace`` builds each of them once per session and cuts its lineage with a
reliable checkpoint in the cluster's shared checkpoint folder, so later stages
neither recompute the chain nor depend on executors that may be gone.
"""

from __future__ import annotations

import functools
import threading
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import attributes as attr
from basketry.operators import cf
from basketry.operators import cleaning as cl
from basketry.operators import features as feat
from basketry.operators import ml
from basketry.operators import modelling as mdl
from basketry.operators import sampling as smp
from basketry.session import checkpoint_root, stage_folder, written
from basketry.sources.raw import RawTables
from basketry.sources.runs import StoredRun
from basketry.sources.sinks import new_version

DEFAULT_CUTOFF = "2015-01-01"
DEFAULT_SEED = 568
DEFAULT_NEIGHBOURS = 11


class SampleSizes(NamedTuple):
    """Sizes of the modelling data: customers drawn from each pool, popular and new candidates, negatives per order."""

    earlier: int = 1000
    new_buyers: int = 500
    top_products: int = 25
    new_candidates: int = 10
    negatives: int = 5


_LOCK = threading.RLock()
_WORKSPACES: dict[tuple, "Workspace"] = {}


def stage(checkpoint: bool = True):
    """Memoise a Workspace method; optionally checkpoint its DataFrame."""

    def deco(fn):
        @functools.wraps(fn)
        def wrapper(self, *args, **kwargs):
            key = (fn.__name__, args, tuple(sorted(kwargs.items())))
            with self._lock:
                if key not in self._memo:
                    df = fn(self, *args, **kwargs)
                    if checkpoint and isinstance(df, DataFrame):
                        checkpoint_root(self.spark)
                        df = df.checkpoint(eager=True)
                    self._memo[key] = df
                return self._memo[key]

        return wrapper

    return deco


class Workspace:
    def __init__(
        self, spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF, seed: int = DEFAULT_SEED, sizes: SampleSizes = SampleSizes()
    ):
        self.spark = spark
        self.folder = folder
        self.cutoff = cutoff
        self.seed = seed
        self.sizes = sizes
        self.raw = RawTables(spark, folder)
        self._memo: dict = {}
        self._lock = threading.RLock()

    # ---- cleaning -------------------------------------------------------------
    @stage()
    def lines(self) -> DataFrame:
        return cl.clean_transactions(self.raw.txn_lines)

    @stage()
    def kept_lines(self) -> DataFrame:
        return cl.exclude_orders(self.lines(), self.raw.products)

    @stage(checkpoint=False)
    def products(self) -> DataFrame:
        return self.raw.products

    @stage()
    def clean_products(self) -> DataFrame:
        return cl.clean_products(self.raw.products, self.kept_lines())

    @stage()
    def clean_customers(self) -> DataFrame:
        return cl.clean_customers(self.raw.customers, self.kept_lines())

    @stage(checkpoint=False)
    def clean_mail(self) -> DataFrame:
        return written(cl.clean_mail_events(self.raw.mail_events, self.kept_lines()), "clean_mail")

    @stage(checkpoint=False)
    def clean_sessions(self) -> DataFrame:
        return written(cl.clean_web_sessions(self.raw.web_sessions, self.kept_lines()), "clean_sessions")

    @stage(checkpoint=False)
    def clean_hits(self) -> DataFrame:
        return written(cl.clean_web_hits(self.raw.web_hits, self.kept_lines()), "clean_hits")

    # ---- product labels -------------------------------------------------------
    @stage()
    def item_long(self) -> DataFrame:
        return attr.item_attributes_long(self.raw.products)

    @stage()
    def item_features(self) -> DataFrame:
        return feat.item_features(self.clean_products())

    @stage()
    def customer_features(self) -> DataFrame:
        return feat.customer_features(self.clean_customers())

    # ---- similarity -----------------------------------------------------------
    @stage()
    def pairs(self) -> DataFrame:
        attrs = cf.purchase_attrs(self.kept_lines(), self.item_long(), self.cutoff)
        return cf.customer_item_pairs(attrs)

    @stage()
    def cosine(self) -> DataFrame:
        return cf.item_cosine(self.pairs())

    @stage()
    def neighbours(self, n: int = DEFAULT_NEIGHBOURS) -> DataFrame:
        return cf.top_neighbours(self.cosine(), n)

    @stage()
    def scores(self, n: int = DEFAULT_NEIGHBOURS) -> DataFrame:
        return cf.cf_scores(self.pairs(), self.neighbours(n))

    # ---- modelling data -------------------------------------------------------
    @stage()
    def new_product_buyers(self) -> DataFrame:
        return smp.new_product_buyers(self.kept_lines(), self.raw.new_products, self.cutoff)

    @stage()
    def sample(self) -> DataFrame:
        return smp.sample_customers(
            self.kept_lines(), self.new_product_buyers(), self.cutoff, self.sizes.earlier, self.sizes.new_buyers, self.seed
        )

    @stage()
    def positives(self) -> DataFrame:
        return smp.positive_rows(self.kept_lines(), self.sample(), self.cutoff)

    @stage()
    def top_products(self) -> DataFrame:
        return smp.top_products(self.positives(), self.sizes.top_products)

    @stage(checkpoint=False)
    def candidates(self) -> list:
        new_bought = smp.new_products_bought(self.kept_lines(), self.raw.new_products, self.cutoff)
        return smp.candidate_products(self.top_products(), new_bought, self.sizes.new_candidates, self.seed)

    @stage()
    def negatives(self) -> DataFrame:
        return smp.negative_samples(self.positives(), self.candidates(), self.sizes.negatives, self.seed)

    @stage()
    def target(self) -> DataFrame:
        return smp.target_data(self.positives(), self.negatives())

    @stage()
    def cf_table(self) -> DataFrame:
        # Neighbours come from all customers, scores are needed for the labelled ones only.
        pairs = self.pairs().join(self.target().select("customer_id").distinct(), "customer_id", "left_semi")
        return mdl.cf_features(self.target(), cf.cf_scores(pairs, self.neighbours(DEFAULT_NEIGHBOURS)), self.item_long())

    @stage()
    def roles(self) -> DataFrame:
        return smp.stratified_split(self.target(), self.seed)

    @stage()
    def model_table(self) -> DataFrame:
        return mdl.model_table(self.cf_table(), self.roles(), self.item_features(), self.customer_features())

    @stage(checkpoint=False)
    def aligned(self) -> tuple:
        train, test, features = mdl.align_columns(self.model_table())
        return train.checkpoint(eager=True), test.checkpoint(eager=True), features

    @stage(checkpoint=False)
    def scaled(self) -> tuple:
        train, test, features = self.aligned()
        numeric = mdl.numeric_columns(train, features)
        stats = mdl.scaling_stats(train, numeric)
        return (
            mdl.scale(train, stats).checkpoint(eager=True),
            mdl.scale(test, stats).checkpoint(eager=True),
            numeric,
        )


    @stage(checkpoint=False)
    def spatial(self) -> tuple:
        train, test, numeric = self.scaled()
        return (
            mdl.spatial_sign(train, numeric).checkpoint(eager=True),
            mdl.spatial_sign(test, numeric).checkpoint(eager=True),
            numeric,
        )

    @stage()
    def kernel_width(self) -> DataFrame:
        train, _, numeric = self.scaled()
        return mdl.kernel_width(train, numeric, seed=self.seed)

    # ---- models ---------------------------------------------------------------
    @stage(checkpoint=False)
    def run(self) -> StoredRun:
        """Where this workspace stores its models and what they predict."""
        return StoredRun(self.spark, stage_folder(self.spark, f"models-{new_version()}"))

    def family(self, name: str) -> ml.Family:
        """The classifier family ``name`` with its whole grid."""
        train, _, features = self.aligned()
        width = self.kernel_width().first()["sigma_low"] if name == "svm_rbf" else None
        return ml.family(name, len(mdl.numeric_columns(train, features)), width, self.seed)

    @stage(checkpoint=False)
    def tuned(self, name: str) -> ml.TunedModel:
        """Tune, refit and score one model."""
        train, test, features = self.aligned()
        return ml.tuned(self.run(), self.family(name), train, test, mdl.numeric_columns(train, features))


def workspace(
    spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF, seed: int = DEFAULT_SEED, sizes: SampleSizes = SampleSizes()
) -> Workspace:
    """The session's Workspace for ``folder`` (created on first use)."""
    key = (id(spark), spark.sparkContext.applicationId, folder.rstrip("/"), cutoff, seed, sizes)
    with _LOCK:
        ws = _WORKSPACES.get(key)
        if ws is None:
            ws = Workspace(spark, folder, cutoff, seed, sizes)
            _WORKSPACES[key] = ws
        return ws
