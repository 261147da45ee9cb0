"""Registry of query entry points by name, for the CLI and programmatic discovery."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wardline.plans.audits import queries as audits
from wardline.plans.estimates import queries as estimates
from wardline.plans.feeds import queries as feeds
from wardline.plans.geography import queries as geography
from wardline.plans.identity import queries as identity
from wardline.plans.loads import queries as loads
from wardline.plans.models import queries as models
from wardline.plans.reports import queries as reports
from wardline.plans.trends import queries as trends
from wardline.streaming import queries as streams

_MODULES = (
    feeds,
    loads,
    audits,
    reports,
    trends,
    geography,
    identity,
    estimates,
    models,
    streams,
)

# An entry point is a public function whose first two parameters are spark and data_dir.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
