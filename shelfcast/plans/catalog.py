"""Registry of all built-in queries and jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from shelfcast.plans.demand import queries as demand
from shelfcast.plans.evaluation import comparisons
from shelfcast.plans.evaluation import queries as evaluation
from shelfcast.plans.exploration import queries as exploration
from shelfcast.plans.features import queries as features
from shelfcast.plans.forecasting import planning
from shelfcast.plans.forecasting import queries as forecasting
from shelfcast.plans.ingestion import queries as ingestion
from shelfcast.plans.quality import queries as quality
from shelfcast.plans.streams import queries as streams
from shelfcast.plans.training import baseline, boosted, open_schema

_MODULES = (
    ingestion,
    exploration,
    quality,
    demand,
    features,
    forecasting,
    baseline,
    boosted,
    open_schema,
    planning,
    evaluation,
    comparisons,
    streams,
)

Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in the given modules as jobs, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


JOBS = discover_jobs(*_MODULES)
