"""Pure-Python reference implementations of text-parsing and iterative jobs that are hard or impossible to write in SQL.

Each takes `Tables` and yields the job's rows as tuples. They share no code with the library, and rely on sequential
text scans and exhaustive pairwise comparisons.
"""

from tests.brute_force import documents, fleet, loop, pages, sites, summaries

MODELS = {
    name: getattr(module, name)
    for module in (documents, fleet, loop, pages, sites, summaries)
    for name in module.JOBS
}
