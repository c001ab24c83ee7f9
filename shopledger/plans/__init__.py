"""Named queries over a folder of raw tables, batch jobs, generators and the return merge.

``queries`` holds one ``(spark, folder) -> DataFrame`` function per query;
``jobs`` the jobs that write reports, exports and curated tables; ``generate``
the seeded synthetic tables; ``merging`` the day-by-day merge of return events;
``reference_sql`` DuckDB SQL stating the expected result of each deterministic query.
"""
