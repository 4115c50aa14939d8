"""Tests for the live sources, using in-memory fake transports, and for dumps on disk."""

import io
import gzip
import json
import socket
from dataclasses import dataclass, field
from pathlib import Path
from unittest.mock import Mock

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql import functions as F

from firmlake.functions.json_items import indent_json, load_with_items
from firmlake.operators.filings import extract_annual_reports
from firmlake.plans.download import download_companies, download_filings
from firmlake.plans.reports import FetchedReports
from firmlake.schemas import TEXT, struct_type
from firmlake.sources import dumps, http
from firmlake.sources.reports import ReportServer
from firmlake.sources.search_index import COMPANY_INDEX, FILING_INDEX, ScrollClient
from tests import brute_force, transports
from tests.compare import assert_rows_equal, collect_rows
from tests.documents import make_filing, filing_hits, make_df, table

cloudpickle.register_pickle_by_value(transports)

ENDPOINT = "https://register.example/companies/_search"
# Dummy credentials for testing.
CREDENTIALS = http.Credentials("made-up-user", "made-up-password")


@dataclass
class ReplayTransport:
    """Replays the recorded attempts for each page of a scroll and captures the requests sent."""

    recorded: list
    page_no: int = 0
    sent: list = field(default_factory=list)

    def __call__(self, request):
        self.sent.append(request)
        attempt = next(
            (row for row in self.recorded if row["page_no"] == self.page_no), None
        )
        if request.method == "DELETE" or attempt is None:
            return http.Response()
        self.recorded.remove(attempt)
        self.page_no += attempt["http_status"] is not None
        return http.Response(
            attempt["http_status"], attempt["body"] and attempt["body"].encode()
        )


@pytest.mark.parametrize(
    ("endpoint", "kind"), [("company", COMPANY_INDEX), ("filing", FILING_INDEX)]
)
def test_client_reads_recorded_pages_and_clears_scroll(odd_register, endpoint, kind):
    request_log = sorted(
        odd_register.table(f"{endpoint}_pages"), key=lambda row: row["request_no"]
    )
    for scroll_no, scroll in odd_register.reads(endpoint).items():
        transport = ReplayTransport(
            [row for row in request_log if row["scroll_no"] == scroll_no]
        )
        requests = [
            {
                "request_no": request_no,
                "page_no": page_no,
                "http_status": response.status,
                "body": response.content,
            }
            for request_no, (page_no, response) in enumerate(
                ScrollClient(kind, ENDPOINT, transport=transport).pages(0)
            )
        ]
        assert (
            brute_force.replay_requests(requests, kind.attempts).pages == scroll.pages
        )
        if scroll.pages:
            assert (transport.sent[-1].method, json.loads(transport.sent[-1].body)) == (
                "DELETE",
                {"scroll_id": ["cursor"]},
            )


def test_client_sends_expected_scroll_requests():
    page = {
        "page_no": 0,
        "http_status": 200,
        "body": '{"_scroll_id": "c", "hits": {"hits": [{}]}}',
    }
    transport = ReplayTransport([page])
    pages = ScrollClient(
        COMPANY_INDEX, ENDPOINT, CREDENTIALS, year=2020, reads=4, transport=transport
    ).pages(2)
    next(pages)
    next(pages)
    pages.close()

    search_request, scroll_request, clear_request = transport.sent
    payload = json.loads(search_request.body)
    assert search_request.url == f"{ENDPOINT}?scroll=5m"
    assert (payload["size"], payload["slice"]) == (3000, {"id": 2, "max": 4})
    date_range = {
        "Vrvirksomhed.sidstOpdateret": {"gte": "2020-01-01", "lt": "2021-01-01"}
    }
    assert payload["query"] == {"bool": {"should": [{"range": date_range}]}}
    assert (
        scroll_request.url
        == clear_request.url
        == "https://register.example/_search/scroll"
    )
    assert clear_request.method == "DELETE"
    assert all(
        request.headers["Authorization"].startswith("Basic ")
        for request in transport.sent
    )
    assert "Basic" not in repr(search_request)
    assert "made-up" not in repr(CREDENTIALS)


def test_only_valid_http_urls_are_requested(tmp_path):
    (tmp_path / "local").write_text("not for the archive")
    for url in ((tmp_path / "local").as_uri(), "", "http://[broken"):
        assert http.send(http.Request("GET", url, 1)) == http.Response()


def test_connect_timeout_is_separate_from_read_timeout(monkeypatch):
    connection = Mock(
        **{
            "makefile.return_value": io.BytesIO(
                b"HTTP/1.1 200 OK\r\nContent-Length: 2\r\n\r\nok"
            )
        }
    )
    connect = Mock(return_value=connection)
    monkeypatch.setattr(socket, "create_connection", connect)
    assert http.send(
        http.Request("GET", "http://register.example/", 300)
    ) == http.Response(200, b"ok")
    assert connect.call_args.args[1] == 30
    connection.settimeout.assert_called_once_with(300)
    assert (
        cloudpickle.loads(cloudpickle.dumps(http.send))(
            http.Request("GET", "no address", 1)
        )
        == http.Response()
    )


def read_published_records(download):
    return [
        json.loads(line)
        for file in Path(download.json_folder).rglob("part-*")
        for line in file.read_bytes().splitlines()
    ]


def test_restart_retries_only_incomplete_scrolls(spark, tmp_path, caplog):
    def run_download(num_slices=3, **index_options):
        index = transports.FakeSearchIndex(**index_options)
        return download_companies(
            spark,
            ENDPOINT,
            str(tmp_path),
            CREDENTIALS,
            page_size=2,
            reads=num_slices,
            transport=index,
        )

    first_run = run_download(version="first", failing={1})
    assert_rows_equal(
        first_run.incomplete_reads().select("scroll_no", "outcome", "hits_read"),
        [(1, "http_error", 2)],
    )
    assert len(read_published_records(first_run)) == 10
    assert "http_error" in caplog.text
    assert not Path(first_run.json_folder, "_SUCCESS").exists()
    with pytest.raises(ValueError, match="another number of reads"):
        run_download(num_slices=4, version="second")

    second_run = run_download(version="second")
    expected = [
        transports.hit(scroll_no, hit_no, "second" if scroll_no == 1 else "first")
        for scroll_no in range(3)
        for hit_no in range(5)
    ]
    assert (
        sorted(read_published_records(second_run), key=lambda hit: hit["_id"])
        == expected
    )
    assert [
        json.loads(row.hit)
        for row in second_run.numbered_hits().orderBy("hit_no").collect()
    ] == expected
    assert Path(second_run.json_folder, "_SUCCESS").exists()
    output_and_logs = (
        b"".join(file.read_bytes() for file in tmp_path.rglob("*") if file.is_file())
        + caplog.text.encode()
    )
    assert b"made-up" not in output_and_logs
    assert CREDENTIALS.header()["Authorization"].encode() not in output_and_logs


def test_scrolls_completed_before_interruption_are_not_refetched(spark, tmp_path):
    def run_download(**index_options):
        index = transports.FakeSearchIndex(**index_options)
        return download_filings(
            spark, ENDPOINT, str(tmp_path), page_size=3, reads=4, transport=index
        )

    with pytest.raises(Exception, match="stopped"):
        run_download(version="first", failing={2}, stopping={3})
    versions = ["first", "first", "second", "second"]
    expected = [
        transports.hit(scroll_no, hit_no, version)
        for scroll_no, version in enumerate(versions)
        for hit_no in range(5)
    ]
    assert (
        sorted(
            read_published_records(run_download(version="second")),
            key=lambda hit: hit["_id"],
        )
        == expected
    )


def test_json_numbers_and_escapes_are_preserved(spark, tmp_path):
    hit = r'{"_id":"æ","_source":{"amounts":[12345678901234567890.123456,25000000.50,1e400,-0.0],"none":{}}}'
    bodies = [
        f'{{"hits": {{"hits": [ {hits} ], "total": 1}}, "_scroll_id": "c"}}'
        for hits in (hit, "")
    ]
    request_log = [
        dict(request_no=i, scroll_no=0, page_no=i, http_status=200, body=body)
        for i, body in enumerate(bodies)
    ]
    table(spark, "company_pages", request_log).write.parquet(f"{tmp_path}/recording")
    download = download_companies(spark, f"{tmp_path}/recording", str(tmp_path))
    assert_rows_equal(download.hits().select("hit"), [(hit,)])
    assert_rows_equal(
        dumps.read_raw_dumps(spark, download.json_folder).select("hit"), [(hit,)]
    )
    dumps.write_json_arrays(download.hits(), f"{tmp_path}/arrays")
    assert (
        "".join(dumps.read_raw_dumps(spark, f"{tmp_path}/arrays").first().hit.split())
        == hit
    )


JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text(r'ab"\[]{},: '),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.sampled_from(["a", "}", ""]), children),
    max_leaves=8,
)


@given(st.lists(JSON_VALUES, max_size=3))
def test_json_item_extraction_and_indentation_match_stdlib(values):
    text = json.dumps({"before": values, "hits": values})
    assert load_with_items(text, ["hits"]) == {
        "before": values,
        "hits": [(v, json.dumps(v)) for v in values],
    }
    assert indent_json(text) == json.dumps(json.loads(text), indent=4)
    for malformed in (
        text[:-1],
        text + "]",
        text.replace('"hits"', "1"),
        text.replace('"hits": [', '"hits": [NaN'),
    ):
        with pytest.raises(ValueError):
            load_with_items(malformed, ["hits"])


def test_recording_filtered_by_year_is_published_unchanged(
    spark, odd_folder, odd_register, tmp_path
):
    def is_in_2022(hit):
        period = brute_force.get(hit, "_source.regnskab.regnskabsperiode") or {}
        return 2022 in map(brute_force.year, period.values())

    download = download_filings(
        spark, f"{odd_folder}/filing_pages.parquet", str(tmp_path), year=2022
    )
    expected = list(filter(is_in_2022, odd_register.downloaded("filing")))
    assert expected
    assert sorted(map(json.dumps, read_published_records(download))) == sorted(
        map(json.dumps, expected)
    )


def test_saved_reports_are_not_fetched_again(spark, tmp_path):
    urls = extract_annual_reports(
        filing_hits(
            spark,
            *(make_filing("2020-12-31", url) for url in ("a", "a", "b", "c", "d")),
        )
    )
    initial_responses = {
        "a": http.Response(200, b"\xff\x00"),
        "b": http.Response(503, b"busy"),
        "c": http.Response(200, b""),
    }
    fetched = FetchedReports(spark, str(tmp_path))
    fetched.fetch(
        urls,
        ReportServer(
            batch_size=2, transport=transports.FakeFileServer(initial_responses)
        ),
    )
    assert_rows_equal(
        fetched.failures().select("url", "outcome"),
        [("b", "http_error"), ("c", "empty"), ("d", "no_answer")],
    )

    restarted = FetchedReports(spark, str(tmp_path))
    restarted.fetch(
        urls,
        ReportServer(
            transport=transports.FakeFileServer(
                dict.fromkeys("abc", http.Response(200, b"new"))
            )
        ),
    )
    assert_rows_equal(restarted.failures().select("url"), [("d",)])
    assert_rows_equal(
        restarted.archive().files.select("url", "content"),
        [("a", b"\xff\x00"), ("b", b"new"), ("c", b"new")],
    )


def test_interrupted_fetch_keeps_completed_batches(spark, tmp_path):
    urls = spark.range(24).selectExpr("string(id) AS url", "2020 AS report_year")
    responses = {str(i): http.Response(200, b"report") for i in range(24)}
    last_batch_urls = {
        row.url for row in urls.filter("pmod(xxhash64(url, 0), 3) = 2").collect()
    }
    with pytest.raises(Exception, match="stopped"):
        FetchedReports(spark, str(tmp_path)).fetch(
            urls,
            ReportServer(
                transport=transports.FakeFileServer(responses, last_batch_urls)
            ),
        )
    assert_rows_equal(
        FetchedReports(spark, str(tmp_path)).archive().files.select("url"),
        zip(responses.keys() - last_batch_urls),
    )


def test_report_lookup_prunes_partitions_by_year(spark, tmp_path):
    urls = spark.sql(
        "VALUES ('old', 2019), ('both', 2020), ('both', 2021), ('new', 2021), ('down', 2021)"
    )
    urls = urls.toDF("url", "report_year")
    fetched = FetchedReports(spark, str(tmp_path))
    responses = dict.fromkeys(["old", "both", "new"], http.Response(200, b"report")) | {
        "down": http.Response(503)
    }
    fetched.fetch(urls, ReportServer(transport=transports.FakeFileServer(responses)))
    # Corrupt the 2019 partition so that the test fails if it is read.
    for file in tmp_path.glob("**/report_year=2019/part-*"):
        file.write_text("unreadable")
    result = fetched.archive().answers(urls.filter("report_year = 2021"), exact=False)
    assert_rows_equal(
        result, [("both", 200, b"report"), ("new", 200, b"report"), ("down", 503, None)]
    )


@pytest.mark.parametrize(("indent", "line_end"), [(2, "\n"), ("\t", "\r\n")])
def test_indented_array_is_split_across_partitions_and_numbered_in_order(
    spark, configure, tmp_path, indent, line_end
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    hits = [{"_id": str(i), "_source": {"items": [{"n": i}, {}]}} for i in range(80)]
    (tmp_path / "a.json").write_text(json.dumps(hits[:3]))
    (tmp_path / "b.json").write_text(
        json.dumps([*hits[3:70], {}], indent=indent), newline=line_end
    )
    (tmp_path / "c.json").write_text("\n".join(map(json.dumps, hits[70:])))
    rows = (
        dumps.read_raw_dumps(spark, str(tmp_path))
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    sorted_hits = sorted({row.hit_no: row.hit for row in rows}.items())
    assert [json.loads(hit) for _, hit in sorted_hits] == [*hits[:70], {}, *hits[70:]]
    assert len({row.task for row in rows if row.file.endswith("b.json")}) > 3


def test_json_lines_and_array_dumps_round_trip(spark, configure, tmp_path):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    ids = ["Blå Ø", "line\nbreak", " 😀", "[", '"']
    hits = make_df(
        spark,
        [(json.dumps({"_id": text, "other": None}, indent=1),) for text in ids],
        "hit",
    ).coalesce(1)
    folder = tmp_path / "a folder"
    dumps.write_json_lines(hits, f"{folder}/lines")
    dumps.write_json_arrays(hits, f"{folder}/arrays")

    arrays = [
        file.read_text(encoding="utf-8") for file in (folder / "arrays").glob("part-*")
    ]
    assert sorted(len(json.loads(text)) for text in arrays) == [1, 2, 2]
    assert all(text.startswith('[\n    {\n        "_id"') for text in arrays)
    (folder / "compact [1].json").write_text(
        '\n [{"_id": "by hand"}, {"only": "undeclared"}]'
    )
    (folder / "none.json").write_text("[]")
    schema = struct_type(_id=TEXT)
    assert_rows_equal(
        dumps.read_dumps(spark, str(folder), schema).select("_id"),
        zip([*ids, *ids, "by hand", None]),
    )
    for dump_format in ("lines", "arrays"):
        assert sorted(
            collect_rows(
                dumps.read_dumps(spark, f"{folder}/{dump_format}", schema).select("_id")
            )
        ) == sorted(zip(ids))


def test_compressed_array_is_streamed_in_order(spark, tmp_path):
    hits = [
        f'{{"_id": "{number}", "sum": 2.50, "name": "{"Blå " * 150}"}}'
        for number in range(4000)
    ]
    (tmp_path / "all.json.gz").write_bytes(
        gzip.compress(f"[{','.join(hits)}]".encode("utf-8-sig"))
    )
    assert [
        row.hit
        for row in dumps.read_raw_dumps(spark, str(tmp_path))
        .orderBy("hit_no")
        .collect()
    ] == hits


def test_truncated_dump_raises(spark, tmp_path):
    # The corrupted files are synthetic test data.
    for name, text in {
        "array": '[\n  {"_id": "1"},\n  {"_id": ["2"]',
        "lines": '{"_id": "1"}\n{"_id": ',
    }.items():
        (tmp_path / name).write_text(text)
        with pytest.raises(Exception, match=name):
            dumps.read_dumps(
                spark, str(tmp_path / name), struct_type(_id=TEXT)
            ).collect()
