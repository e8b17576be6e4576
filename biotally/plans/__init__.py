"""The named jobs, each a function of ``(spark, root)``.

``root`` is the folder holding the input tables as ``<name>.parquet``.
Modules group the jobs by the table they start from: ``occurrence_reports``
(the landed occurrence table), ``message_jobs`` (provider messages),
``page_jobs`` (landed API fetches), ``cpu_jobs`` (host counter samples),
``report_jobs`` (report folders) and ``streaming_jobs`` (continuously
maintained reports). The ``*.sql`` files beside them are DuckDB SQL stating
what the job of the same name returns; the tests compare the two.
"""
