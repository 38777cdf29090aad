"""Registry of the predefined queries, keyed by name."""

import inspect

from starmill.queries import legacy, loading, operations, quality, star, web_sales

QUERIES = {
    name: function
    for module in (loading, star, quality, operations, legacy, web_sales)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
