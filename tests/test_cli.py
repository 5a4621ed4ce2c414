"""End-to-end CLI tests, from generating logins to printing the monthly series."""

import pytest

from gatetally.cli import main
from gatetally.operators.volume import count_by_month
from gatetally.plans import counting_sql
from gatetally.sinks.console import preview
from gatetally.sinks.tables import KeyedTable
from gatetally.sources.tables import stream_table, table_path
from tests.builders import make_record_schema
from tests.comparison import assert_matches_sql, collect_sorted


def command(name, *flags, **options):
    main(
        [
            name,
            *flags,
            *(
                arg
                for option, value in options.items()
                for arg in (f"--{option}", str(value))
            ),
        ]
    )


@pytest.mark.parametrize("encoding", ["avro", "json"])
def test_generate_publish_count_and_chart(spark, tmp_path, capsys, encoding):
    logins, topic, index = (tmp_path / name for name in ("logins", "topic", "index"))
    registry_options = {"registry": "builtin"} if encoding == "avro" else {}
    command("generate", count=500, output=logins)
    for _ in range(2):
        command(
            "publish",
            logins=logins,
            topic=topic,
            quarantine=tmp_path / "quarantine",
            **registry_options,
        )
        command(
            "count",
            "--until-caught-up",
            topic=topic,
            index=index,
            checkpoint=tmp_path / "checkpoint",
            **registry_options,
        )
    for table, expected_error in (
        (topic, "topic cannot be compacted"),
        (index, "name its key"),
    ):
        with pytest.raises(SystemExit, match=expected_error):
            command("compact", table=table)
    command("compact", table=index, key="month")
    command("compact", table=tmp_path / "quarantine", order="epoch_seconds")
    command("series", index=index, months=3)
    command("preview", topic=topic)

    single_run_counts = collect_sorted(count_by_month(spark.read.parquet(str(logins))))
    assert collect_sorted(KeyedTable(spark, str(index), None, ["month"]).read()) == [
        (month, 2 * n) for month, n in single_run_counts
    ]
    stdout = capsys.readouterr().out
    assert "0000000000-change" in stdout
    assert "3|2022-03|" in stdout and "4|2022-04|" not in stdout
    assert "value_bytes" in stdout


@pytest.mark.parametrize(
    ("mode", "statement"),
    [
        ("--latest-only", counting_sql.AVRO_MONTHLY_LOGINS),
        ("--replay", counting_sql.AVRO_MONTHLY_LOGINS_OF_ALL_VERSIONS),
    ],
    ids=["latest-only", "replay"],
)
def test_count_modes(spark, awkward_dir, tmp_path, mode, statement):
    sources = {
        "topic": table_path(awkward_dir, "avro_topic"),
        "registry": table_path(awkward_dir, "schema_versions"),
    }
    command(
        "count",
        mode,
        "--until-caught-up",
        index=tmp_path / "index",
        checkpoint=tmp_path / "progress",
        **sources,
    )
    assert_matches_sql(
        KeyedTable(spark, str(tmp_path / "index"), None, ["month"]).read(),
        awkward_dir,
        statement,
    )


def test_runs_plan_by_name_with_settings(spark, awkward_dir, tmp_path, capsys):
    command(
        "run",
        "monthly_chart_series",
        data=awkward_dir,
        set="months=2",
        output=tmp_path / "series",
    )
    assert spark.read.parquet(str(tmp_path / "series")).count() == 2

    statement = (
        "statement=SELECT count(DISTINCT user_id) + 4200 FROM visits WHERE user_id = 1"
    )
    command(
        "run",
        "adhoc_result_sql",
        "--set",
        "logins=visits",
        data=awkward_dir,
        set=statement,
    )
    assert "4201" in capsys.readouterr().out

    with pytest.raises(SystemExit, match="takes no setting"):
        command("run", "monthly_logins", data=awkward_dir, set="colour=blue")


def test_list_prints_plan_descriptions(capsys):
    command("list")
    assert (
        "Count the stored login records per calendar month." in capsys.readouterr().out
    )


def test_preview_supports_streaming_dataframes(spark, awkward_dir, capsys):
    preview(stream_table(spark, awkward_dir, "offset_commits"), count=2)
    assert "consumer_group: string" in capsys.readouterr().out
    assert not spark.streams.active


def test_preview_does_not_truncate_values(spark, capsys):
    preview(spark.sql("SELECT repeat('x', 500) || 'end'"))
    assert "x" * 500 + "end" in capsys.readouterr().out


def test_publish_with_custom_schema_files_and_count_resolves_schema_ids(
    spark, tmp_path
):
    logins, topic, index, schemas = (
        tmp_path / name for name in ("logins", "topic", "index", "schemas")
    )
    schema_files = [tmp_path / "key.avsc", tmp_path / "value.avsc"]
    schema_files[0].write_text(make_record_schema(("user_id", "long")))
    schema_files[1].write_text(
        make_record_schema(("timestamp", "long"), ("channel", "string", "web"))
    )
    command("generate", count=50, output=logins)
    targets = {
        "topic": topic,
        "quarantine": tmp_path / "quarantine",
        "schema-table": schemas,
    }
    command(
        "publish",
        "--schema-files",
        *map(str, schema_files),
        logins=logins,
        registry="builtin",
        **targets,
    )
    command(
        "count",
        "--until-caught-up",
        topic=topic,
        index=index,
        checkpoint=tmp_path / "progress",
        registry=schemas,
    )
    counts_df = KeyedTable(spark, str(index), None, ["month"]).read()
    assert collect_sorted(counts_df) == collect_sorted(
        count_by_month(spark.read.parquet(str(logins)))
    )
