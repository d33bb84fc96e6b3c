"""Test settings files and the CLI. All credentials are fake."""

from pathlib import Path

import pytest

from rowtide import Field, TableSpec, load_settings
from rowtide.cli import main
from rowtide.definitions import load_sql_definition
from rowtide.jobs import BATCH, STREAMING, discover_jobs
from tests.comparison import assert_same, run_sql

ROOT = Path(__file__).parent.parent
SECRETS = {
    "SHOP_DB_USER": "reader",
    "SHOP_DB_PASSWORD": 'made"up',
    "SHOP_MONGO_URI": "mongodb://u:invented@example.com",
}


def test_example_settings_read_credentials_from_env_and_hide_them_in_repr(monkeypatch):
    for name, value in SECRETS.items():
        monkeypatch.setenv(name, value)
    settings = load_settings(ROOT / "shop.example.toml")
    assert settings.snapshots.options == {
        "driver": "org.postgresql.Driver",
        "user": "reader",
        "password": 'made"up',
    }
    assert (settings.mirror.uri, settings.drain) == (SECRETS["SHOP_MONGO_URI"], False)
    assert [spec.name for spec in settings.tables] == [
        "orders",
        "products",
        "order_details",
        "coupons",
    ]
    assert not any(value in repr(settings) for value in SECRETS.values())


def test_missing_env_var_is_named_in_error(monkeypatch):
    monkeypatch.delenv("SHOP_DB_USER", raising=False)
    with pytest.raises(ValueError, match="SHOP_DB_USER"):
        load_settings(ROOT / "shop.example.toml")


@pytest.mark.parametrize("tables", ['["orders"]', "orders"])
def test_job_runs_from_settings_file_with_parameters(spark, unruly, tmp_path, tables):
    config = tmp_path / "shop.toml"
    output = str(tmp_path / "result")
    config.write_text(
        f"store = '{tmp_path}'\ndrain = false\nsnapshots.path = '{unruly}'\ntopics.path = '{unruly}'\n"
    )
    parameters = [
        "--param",
        f"tables={tables}",
        "--param",
        "load=never",
        "--param",
        "apply_reads=true",
    ]
    main(
        [
            "replicate_tables",
            "--config",
            str(config),
            "--drain",
            "--output",
            output,
            *parameters,
        ]
    )
    expected = run_sql(
        unruly, load_sql_definition(STREAMING, "bootstrap_orders_from_topic")
    )
    assert_same(spark.read.parquet(output).drop("collection"), expected)
    assert (tmp_path / "collections" / "orders").is_dir()


def test_help_and_readme_list_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    usage = capsys.readouterr().out
    readme = (ROOT / "README.md").read_text(encoding="utf-8")
    assert [
        name
        for name in discover_jobs(BATCH, STREAMING)
        if name not in usage or f"`{name}`" not in readme
    ] == []


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        (["top_products_per_month", "--data", "shop", "--param", "place=1"], "'place'"),
        (["purge_soft_deleted", "--data", "shop", "--peek"], "--peek"),
        (["purge_soft_deleted", "--data", "shop"], "'deleted_before'"),
        (["resync_from_snapshot", "--data", "shop"], "'read_at'"),
        (["merge_changes", "--data", "shop"], "'table'"),
        (["first_load", "--config", str(ROOT / "pyproject.toml")], "[snapshots]"),
    ],
)
def test_invalid_arguments_are_reported_before_spark_starts(
    capsys, arguments, complaint
):
    with pytest.raises(SystemExit):
        main(arguments)
    assert complaint in capsys.readouterr().err


@pytest.mark.parametrize(
    "name, sql_type", [("gift wrap", "boolean"), ("tags", "array<string>")]
)
def test_field_rejects_invalid_name_or_unsupported_type(name, sql_type):
    with pytest.raises(ValueError, match=name):
        Field(name, sql_type)


@pytest.mark.parametrize(
    "key, other, complaint",
    [("code", "code", "integer"), ("number", "Number", "twice")],
)
def test_table_spec_requires_integer_key_and_unique_field_names(key, other, complaint):
    with pytest.raises(ValueError, match=complaint):
        TableSpec("coupons", key, (Field("number", "int"), Field(other, "string")))
