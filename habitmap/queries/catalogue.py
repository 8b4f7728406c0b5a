"""Registry of all built-in queries, keyed by name."""

import inspect

from habitmap.queries import (
    alerting,
    cleaning,
    clustering,
    components,
    jobs,
    loading,
    profiles,
    streams,
)

QUERIES = {
    name: query
    for module in (
        jobs,
        loading,
        cleaning,
        components,
        clustering,
        profiles,
        alerting,
        streams,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and inspect.getmodule(query) is module
    and not name.startswith("_")
}
