"""Reading raw files, and storing results safely."""

from __future__ import annotations

import csv
import io
import json
import os
import random
from datetime import datetime
from pathlib import Path
from unittest import mock
from urllib.error import HTTPError

import pytest
from pyspark.sql import functions as F

from hustings.operators.frames import create_local_df
from hustings.plans.collection.files import archive_index
from hustings.sources import lookups, tables, workspace
from hustings.sources.commits import CommitLog
from hustings.sources.delimited import CsvExport, read_list
from hustings.sources.inputs import Inputs
from hustings.sources.service import HttpService, fetch_pages
from hustings.sources.tables import KeyedTable, TableSet
from tests.support import collect_sorted_rows, count_scanned_rows, settings, stopped_at

LIST_SCHEMA = {"id": "bigint", "name": "string", "account": "bigint"}


def _write_list(path: Path, rows: list[tuple]) -> str:
    with path.open("w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file, delimiter=";").writerows([("Nom", "Compte"), *rows])
    return str(path)


@pytest.mark.parametrize("odd_name", [' a;"b" ', "two\nlines;"])
def test_list_rows_are_numbered_in_file_order_across_pieces(spark, tmp_path, odd_name):
    rows = [(odd_name if n % 50 == 0 else f"é{-n}", 2**63 - n) for n in range(1, 3000)]
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "7k",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        read = read_list(spark, _write_list(tmp_path / "list.csv", rows), LIST_SCHEMA)
    assert collect_sorted_rows(read) == [
        (n, *row, None) for n, row in enumerate(rows, 1)
    ]


def test_pieces_of_a_list_may_begin_anywhere_within_quotes(
    spark, tmp_path, no_broadcast
):
    chance = random.Random(6)
    names = [
        "".join(chance.choices('";\n a', k=chance.randrange(1, 12)))
        for _ in range(1_500)
    ]
    rows = [(name, n) for n, name in enumerate([*names, "many\n" * 2_000, *names], 1)]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3k"}):
        read = read_list(spark, _write_list(tmp_path / "list.csv", rows), LIST_SCHEMA)
    assert collect_sorted_rows(read) == [(n, name, n, None) for name, n in rows]


@pytest.mark.parametrize("last", ["d", "d\ne"])
def test_a_malformed_line_keeps_its_number_and_its_text(spark, tmp_path, last):
    path = _write_list(
        tmp_path / "list.csv", [("a", "1,2E+17"), ("b",), ("", ""), (last, 4)]
    )
    assert collect_sorted_rows(read_list(spark, path, LIST_SCHEMA)) == [
        (1, "a", None, "a;1,2E+17"),
        (2, "b", None, "b"),
        (3, None, None, None),
        (4, last, 4, None),
    ]


@pytest.mark.parametrize("separator", [",", ";"])
def test_any_text_survives_an_export(spark, tmp_path, separator):
    chance = random.Random(2)
    letters = " \t\r\n\",;\\#'a😀\x00\x01\x85\ufeff\u2028"
    texts = [
        "".join(chance.choices(letters, k=chance.randrange(5))) for _ in range(20_000)
    ]
    rows = [
        *zip(texts, reversed(texts)),
        (None, None),
        ("x", "y"),
        ("null", "é" * 50_000),
    ]
    export = CsvExport(spark, str(tmp_path), {"x": "string", "y": "string"}, separator)
    export.replace(create_local_df(spark, rows, "x string, y string"))
    read = export.read()
    assert sorted(map(repr, collect_sorted_rows(read))) == sorted(
        repr((x or None, y or None)) for x, y in rows
    )


@pytest.mark.usefixtures("either_reader")
def test_a_folder_of_json_files_gives_records_listing_and_damage(spark, tmp_path):
    odd_name = "1__é +%20__2012.json"
    # The records are made up, and the damage to them and to the files is deliberate.
    records = [
        {"id": "9007199254740993", "x": 1},
        {"id": "2", "author_id": "?"},
        5,
        {"id": "3"},
    ]
    bodies = {
        odd_name: json.dumps(records),
        "empty.json": "[]",
        "cut.json": '[{"id": "4"}, {"id"',
        "blank.json": "",
        "_x.json": '[{"id": "6"}]',
        ".y.json": "",
        "_notes": "",
        "endless.json": "[Infinity]",
        "old.json.bak": '[{"id": "5"}]',
    }
    folder = tmp_path / "l'été 2012"
    (folder / "other").mkdir(parents=True)
    for name, body in (bodies | {"other/ignored.json": "["}).items():
        (folder / name).write_text(body, encoding="utf-8")
    inputs = Inputs(spark, str(folder))
    assert collect_sorted_rows(
        inputs["posts"].select("file_pos", "file_name", "id")
    ) == [
        (0, odd_name, "9007199254740993"),
        (0, "_x.json", "6"),
        *((place, odd_name, post) for place, post in enumerate(["2", None, "3"], 1)),
    ]
    assert collect_sorted_rows(inputs["archive_files"]) == sorted(zip(bodies))
    broken = [".y.json", "blank.json", "cut.json", "endless.json"]
    assert collect_sorted_rows(inputs.broken_post_files()) == list(zip(broken))


@pytest.mark.usefixtures("either_reader")
def test_large_files_are_parsed_by_many_tasks_and_just_like_small_ones(spark, tmp_path):
    chance = random.Random(4)
    texts = [
        "".join(chance.choices('{}[],"\\ é\n', k=chance.randrange(40)))
        for _ in range(80)
    ]
    records = [{"id": str(n), "text": text, "geo": {}} for n, text in enumerate(texts)]
    large = json.dumps(records, ensure_ascii=False, indent=1)
    gap = " " * 2_000
    # All but the first three are damaged on purpose.
    bodies = [large, f"[{gap}]\n", f"{gap}[1, null, [{{}}]]", f"\ufeff{large}"]
    bodies += [
        large[:-1],
        large[:-2],
        large[:3_000],
        f"{large}}}",
        f"{large}[]",
        f"x{large}",
        gap,
    ]
    bodies += [
        f"{large[:-1]},]",
        f"{large[:-1]}}}",
        large.replace('"7"', "NaN"),
        f"[1 2{gap}]",
    ]
    for number, body in enumerate(bodies):
        (tmp_path / f"{number:02}.json").write_text(body, encoding="utf-8")
    whole = Inputs(spark, str(tmp_path))
    assert collect_sorted_rows(whole.broken_post_files()) == [
        (f"{n:02}.json",) for n in range(3, len(bodies))
    ]

    small_tasks = {
        "spark.sql.files.maxPartitionBytes": "1500",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with settings(spark, small_tasks):
        pieces = Inputs(spark, str(tmp_path))
        posts = pieces["posts"]
    assert collect_sorted_rows(posts) == collect_sorted_rows(whole["posts"])
    assert collect_sorted_rows(pieces.broken_post_files()) == collect_sorted_rows(
        whole.broken_post_files()
    )
    first = posts.filter("file_name = '00.json'")
    assert collect_sorted_rows(first.select("file_pos", "text")) == list(
        enumerate(texts)
    )
    assert first.select(F.input_file_name()).distinct().count() > 1


def test_a_missing_input_is_named(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="candidats.parquet"):
        Inputs(spark, str(tmp_path))["candidats"]


def _make_key_value_df(spark, values: dict):
    return create_local_df(spark, values.items(), "key int, value string")


@pytest.mark.parametrize("rewrite_share", [0, 1000])
def test_upserts_behave_like_a_dictionary_through_folding(
    spark, tmp_path, rewrite_share
):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    expected = {}
    with mock.patch.multiple(tables, MAX_PARTS=4, REWRITE_SHARE=rewrite_share):
        for step in range(9):
            changes = {
                key: None if key == step else str(step)
                for key in range(step % 3, step + 2)
            }
            table.upsert(
                _make_key_value_df(spark, changes).select("value", "key")
                if step
                else _make_key_value_df(spark, changes)
            )
            expected |= changes
            assert collect_sorted_rows(table.read()) == sorted(expected.items())
    assert len(CommitLog(spark, str(tmp_path)).latest()["parts"]) < 4


def test_a_lookup_reads_a_small_part_of_a_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.replace(
        spark.range(500_000).selectExpr("id * 7919 % 500000 AS key", "id AS value")
    )
    sought = spark.range(0, 500_000, 100_000).toDF("key")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        found = table.around(sought)
        assert len(found.collect()) == 5
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 500_000 / 25


def test_scattered_keys_read_a_page_each_of_ten_million_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    n_rows = 10_000_000
    table.replace(spark.range(n_rows).selectExpr("3 * id AS key", "hash(id) AS value"))
    table.upsert(
        spark.range(0, n_rows, 1_000).selectExpr("3 * id AS key", "0 AS value")
    )
    for n_keys, share in [(300, 0.01), (3_000, 0.08)]:
        keys = random.Random(n_keys).sample(range(3 * n_rows), n_keys)
        found = table.around(
            create_local_df(spark, zip([*keys, 3_000, None]), "key bigint")
        )
        values = dict(collect_sorted_rows(found))
        assert (
            set(values) == {3_000, *(key for key in keys if key % 3 == 0)}
            and not values[3_000]
        )
        assert count_scanned_rows(found) < share * n_rows


def test_a_crowded_batch_with_some_stray_keys_reads_little_besides_its_own_rows(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    n_rows = 10_000_000
    table.replace(spark.range(n_rows).selectExpr("id AS key", "hash(id) AS value"))
    strays = random.Random(1).sample(range(n_rows), 300)
    keys = {
        *strays,
        *range(2_000_000, 2_050_000),
        *range(n_rows - 100_000, n_rows + 100_000),
    }
    found = table.around(create_local_df(spark, zip(keys), "key bigint"))
    assert {key for key, _ in collect_sorted_rows(found)} == {
        key for key in keys if key < n_rows
    }
    assert count_scanned_rows(found) < 0.03 * n_rows


@pytest.mark.parametrize(
    "length, n_keys", [(0, 9), (2, 5), (4, 11), (4, 12), (4, 13), (5, 400)]
)
def test_a_filter_for_too_many_keys_still_passes_every_one(
    spark, monkeypatch, length, n_keys
):
    monkeypatch.setattr(lookups, "MAX_TERMS", 3)
    keys = [
        -(2**63),
        2**63 - 1,
        *(n**5 for n in random.Random(n_keys).sample(range(900), n_keys)),
    ]
    sought = create_local_df(spark, zip([*keys, *keys[:3], None]), "position bigint")
    with settings(spark, dict.fromkeys(lookups.LOOKUP_SETTINGS, str(length))):
        passed = sought.filter(lookups.build_pushdown_filter(sought))
    assert set(collect_sorted_rows(passed)) == set(zip(keys))


@pytest.mark.parametrize("max_terms", [2, 128])
def test_texts_are_looked_up_one_by_one_or_else_by_ranges(
    spark, tmp_path, monkeypatch, max_terms
):
    monkeypatch.setattr(tables, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(lookups, "MAX_TERMS", max_terms)
    tags = [f"{n:05} l'\"é\\%${{x}}" for n in range(20_000)]
    table = KeyedTable(spark, str(tmp_path), ["tag"])
    table.replace(create_local_df(spark, zip(["", "🗳🗳🗳", *tags]), "tag string"))
    sought = create_local_df(spark, zip(["", "🗳🗳🗳", *tags[:1_000:2]]), "tag string")
    assert collect_sorted_rows(table.matching(sought)) == collect_sorted_rows(sought)
    assert count_scanned_rows(table.around(sought)) < 1_500
    assert table.matching(sought.limit(0)).isEmpty()


def test_only_superseded_folders_of_ones_own_making_are_deleted(spark, tmp_path):
    TableSet(spark, str(tmp_path)).replace({"a": spark.range(1)})
    store = TableSet(spark, str(tmp_path))
    for size in (2, 3):
        store.replace({"a": spark.range(size)})
    store.change(appended={"a": spark.range(1)}, replaced={})
    assert store.retire(keep=4) == []
    assert store.retire(keep=1) == [str(tmp_path / "v000001")]
    assert sorted(path.name for path in tmp_path.glob("v*")) == [
        "v000001",
        "v000003",
        "v000004",
    ]
    assert store.read()["a"].count() == 4


def test_appended_rows_are_those_added_since_a_table_was_replaced(spark, tmp_path):
    store = TableSet(spark, str(tmp_path))
    store.replace({"a": spark.range(3)})
    assert store.appended("a").isEmpty()
    for added in ([(1,), (None,)], [], [(1,)]):
        store.change(
            appended={"a": spark.createDataFrame(added, "id bigint")}, replaced={}
        )
    assert collect_sorted_rows(store.appended("a")) == [(1,), (1,), (None,)]


def test_a_stopped_write_leaves_the_table_and_its_readers_untouched(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.replace(_make_key_value_df(spark, {1: "old"}))
    earlier = table.read()
    with stopped_at(CommitLog, "publish"):
        table.upsert(_make_key_value_df(spark, {1: "lost", 2: "lost"}))
    table.insert_absent(_make_key_value_df(spark, {1: "ignored", 3: "new"}))
    assert collect_sorted_rows(table.read()) == [(1, "old"), (3, "new")]
    assert collect_sorted_rows(earlier) == [(1, "old")]


def test_a_table_set_is_replaced_whole_or_not_at_all(spark, tmp_path):
    store = TableSet(spark, str(tmp_path))
    store.replace({"a": spark.range(1), "b": spark.range(0)})
    with pytest.raises(Exception, match="disk full"):
        store.replace(
            {
                "a": spark.range(5),
                "b": spark.range(1).filter(F.isnull(F.raise_error("disk full"))),
            }
        )
    assert {name: rows.count() for name, rows in store.read().items()} == {
        "a": 1,
        "b": 0,
    }


def test_the_sessions_shared_folder_is_used(spark, tmp_path):
    session = mock.Mock(**{"conf.get.return_value": "hdfs:///shared/"})
    assert workspace.new_shared_path(session, "job").startswith("hdfs:///shared/job-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_a_cluster_never_gets_a_local_temporary_folder(master):
    unset = {
        "conf.get.return_value": None,
        "sparkContext.getCheckpointDir.return_value": None,
    }
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(
            mock.Mock(**unset, **{"sparkContext.master": master})
        )


def test_paging_ends_at_a_page_that_points_back():
    following = {None: "a", "a": "b", "b": "a"}

    def service(account, parameters):
        return json.dumps(
            {"meta": {"next_token": following[parameters.get("pagination_token")]}}
        )

    chain = fetch_pages(service, 1, datetime.min, datetime.max, [])
    assert [token for token, _ in chain] == [None, "a", "b"]


def test_the_http_service_waits_out_limits_but_not_refusals(tmp_path):
    # The token and the address are made up, and no connection is opened.
    (tmp_path / "token").write_text("made-up\n")
    service = HttpService("https://example.invalid/{account}", str(tmp_path / "token"))
    answers = [HTTPError("", 429, "", {}, None), TimeoutError(), io.BytesIO(b"{}")]
    answers.append(HTTPError("", 401, "", {}, None))
    with mock.patch("urllib.request.urlopen", side_effect=answers) as opened:
        with mock.patch("time.sleep") as slept:
            assert service(7, {"max_results": 100}) == "{}"
            with pytest.raises(HTTPError):
                service(7, {})
    request = opened.call_args_list[0].args[0]
    assert request.full_url == "https://example.invalid/7?max_results=100"
    assert request.get_header("Authorization") == "Bearer made-up"
    assert [call.args for call in slept.call_args_list] == [(2,), (4,)]
