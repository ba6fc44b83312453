"""pagelake: Spark jobs that turn a paginated JSON API into analytics tables.

The library covers the whole life of the data:

* extraction: page-count probes, page plans, page fetches and image fetches,
  either live (``sources.http``) or replayed from recorded responses;
* landing: dated snapshot objects in a lake, stored as a page table;
* the current ("bronze") table of every entity: the newest version of each
  record, in batch or incrementally with Structured Streaming;
* history, quality and audit reports over the lake and the request logs.

Every job is a plain function from DataFrames (or paths) to a DataFrame, so
Catalyst plans each one as a whole.
"""

__all__ = ["config", "session"]
