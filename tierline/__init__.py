"""Process fetched JSON into bronze, silver and gold tables on Spark, and audit every run."""

from tierline.lakehouse import Lakehouse
from tierline.operators.split import SplitRules
from tierline.plans.bronze import ingest
from tierline.plans.gold import aggregate
from tierline.plans.gold_refresh import refresh_gold
from tierline.plans.silver import refine
from tierline.plans.silver_merge import merge_increment
from tierline.session import build_session

__all__ = [
    "Lakehouse",
    "SplitRules",
    "aggregate",
    "build_session",
    "ingest",
    "merge_increment",
    "refine",
    "refresh_gold",
]
