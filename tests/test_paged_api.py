"""The paged API source over file URLs: pages are fetched on the executors,
missing pages keep a null body, and the landed pages flow into the harvest."""

import json
import os
from biotally.sources.paged_api import read_pages


def test_streamed_pages_resume_after_restart(spark, scratch):
    from biotally.sources.paged_api import stream_pages

    folder = os.path.join(scratch, "api")
    os.makedirs(folder)
    # Page bodies made up for the test.
    for page in range(5):
        with open(os.path.join(folder, f"page-{page}.json"), "w") as fh:
            json.dump({"results": [{"id": page}]}, fh)
    out, checkpoint = os.path.join(scratch, "landed"), os.path.join(scratch, "checkpoint")

    def run(max_pages):
        stream = stream_pages(spark, "gbif", f"file://{folder}/page-{{page}}.json", page_size=1,
                              max_pages=max_pages, retries=0)
        q = (stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
        q.awaitTermination()

    run(3)
    assert sorted(r["page"] for r in spark.read.parquet(out).collect()) == [0, 1, 2]
    run(5)  # restarted with a longer crawl: continues after page 2
    assert sorted(r["page"] for r in spark.read.parquet(out).collect()) == [0, 1, 2, 3, 4]


def test_long_crawls_end_of_data_and_broken_responses(spark, scratch, monkeypatch):
    """More than 720 made-up pages; partitions behind the last page stop after one request; a cut-off response is a failure."""
    import http.client
    import urllib.request

    from biotally.sources import paged_api

    for page in range(800):
        with open(os.path.join(scratch, f"page-{page}.json"), "w") as fh:
            json.dump({"results": [{"id": page}] if page < 770 else []}, fh)
    rows = read_pages(spark, "gbif", f"file://{scratch}/page-{{page}}.json", 800, pages_per_partition=10, retries=0).collect()
    assert sorted(r["page"] for r in rows) == [*range(771), 780, 790]

    def cut_off(url, timeout):
        raise http.client.IncompleteRead(b"")

    monkeypatch.setattr(urllib.request, "urlopen", cut_off)
    assert paged_api.fetch("http://a.example/", 1, 1, 0) == (0, None)
