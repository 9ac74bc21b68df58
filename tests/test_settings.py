from datetime import date, datetime
from pathlib import Path

import pytest

from clickloom import DEFAULTS, Context, Field, SourceSelection, TimeRange
from clickloom.cli import discover_jobs, main
from clickloom.jobs import maintain, validate
from clickloom.presets import PRODUCT_CONTEXT
from clickloom.settings_file import parse_job_options, load_settings
from clickloom.sinks.tables import SavedTable
from tests.support import collect_rows

EXAMPLE = Path(__file__).parent.parent / "examples" / "settings.toml"


def test_settings_file_is_merged_with_defaults():
    settings = load_settings(EXAMPLE)
    assert settings.sources == SourceSelection(exclude=("billing",))
    assert settings.time_range == TimeRange(datetime(2024, 1, 1), datetime(2026, 1, 1))
    assert settings.contexts == (*DEFAULTS.contexts, PRODUCT_CONTEXT)
    assert settings.fields[-1] == Field("list_position", ("slot",), "int")
    assert [field.name for field in settings.fields[:-1]] == [
        field.name for field in DEFAULTS.fields
    ]
    assert "context_campaign_sourse" in settings.field("mkt_source").aliases


def test_settings_file_can_remove_contexts_and_uses_system_clock(tmp_path):
    (tmp_path / "lean.toml").write_text(
        'without_contexts = ["ui_element", "email_list", "resource"]'
    )
    settings = load_settings(tmp_path / "lean.toml")
    assert settings.contexts == DEFAULTS.contexts[:2]
    assert settings.now() > DEFAULTS.now()


def test_job_options_are_converted_to_job_parameter_types():
    assert parse_job_options(
        maintain.merge_late_copies, ["loads.4 = {start = 2025-02-01T01:00:00+01:00}"]
    ) == {"loads": {4: TimeRange(start=datetime(2025, 2, 1))}}
    assert parse_job_options(
        validate.daily_volume_outliers, ["last_day = 2025-03-01"]
    ) == {"last_day": date(2025, 3, 1)}
    assert parse_job_options(
        validate.compare_migration_runs, [f"proposed = '{EXAMPLE}'"]
    )["proposed"].keep_null_ids
    with pytest.raises(ValueError, match="weeks"):
        parse_job_options(validate.daily_quality, ["weeks = 2"])


def test_invalid_settings_raise_descriptive_errors(tmp_path):
    (tmp_path / "typo.toml").write_text("keep_nul_ids = true")
    with pytest.raises(ValueError, match="keep_nul_ids"):
        load_settings(tmp_path / "typo.toml")
    with pytest.raises(ValueError, match="staging"):
        DEFAULTS.changed(target="staging")
    with pytest.raises(ValueError, match="output_dir"):
        DEFAULTS.changed(read_saved=True)
    with pytest.raises(ValueError, match="event_id"):
        DEFAULTS.changed(fields=(), contexts=())
    with pytest.raises(ValueError, match="colour"):
        DEFAULTS.with_contexts(
            Context("theme", "iglu:a", "com_example", condition_fields=("colour",))
        )
    with pytest.raises(ValueError, match="sku"):
        Context("product", "iglu:a", "com_example", required_field="sku")


def test_cli_lists_all_jobs_with_descriptions(capsys):
    main(["list"])
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed_jobs.keys() == discover_jobs().keys()


def test_cli_migrates_and_reports_on_saved_tables(
    spark, warehouse, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr("clickloom.cli.open_session", lambda master: spark)
    for source in ("web", "billing"):
        warehouse.declare(source, "pages")
        warehouse.add("web_pages", warehouse.raw(f"{source}.pages", source))
    path_args = [
        "--input",
        warehouse.path,
        "--output",
        str(tmp_path / "out"),
        "--settings",
        str(EXAMPLE),
    ]
    main(["migrate", *path_args])
    assert "web.pages" in capsys.readouterr().out
    main(
        [
            "run",
            "source_volumes",
            *path_args,
            "--read-saved",
            "--result",
            str(tmp_path / "volumes"),
        ]
    )
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "volumes")), "source_schema", "row_count"
    ) == [("web", 1)]


def test_cli_rolls_back_and_compacts_table(spark, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr("clickloom.cli.open_session", lambda master: spark)
    table = SavedTable(spark, str(tmp_path))
    for number in range(3):
        table.append(spark.range(number, number + 1))
    main(["table", "roll-back", table.path])
    main(["table", "compact", table.path])
    assert "version 5" in capsys.readouterr().out
    assert sorted(
        collect_rows(spark.read.parquet(SavedTable(spark, table.path).location))
    ) == [(0,), (1,)]
