"""Registry of the public queries, keyed by name."""

from __future__ import annotations

import inspect

from tripledger.queries import (
    analytics,
    files,
    loads,
    loyalty,
    maintenance,
    models,
    providers,
    quality,
    reports,
    streams,
)

QUERIES = {
    name: function
    for module in (
        loads,
        maintenance,
        quality,
        files,
        loyalty,
        providers,
        reports,
        streams,
        analytics,
        models,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
