"""End-to-end tests for the CLI, invoked the way a scheduler would call it."""

import pytest

from tests.compare import assert_matches_sql
from tests.conftest import side_by_side
from tillhouse.cli import main
from tillhouse.plans import expected_sql
from tillhouse.reports import REPORTS, run_report
from tillhouse.settings import CLOSING_RUN
from tillhouse.sources import Sources
from tillhouse.storage import Warehouse


def run(command, *arguments):
    return main([command, "--run-at", "2026-01-01T01:00+01:00", *map(str, arguments)])


@pytest.fixture(scope="module")
def target(spark, odd_dir, tmp_path_factory):
    target = tmp_path_factory.mktemp("warehouse")
    assert (
        run("build", "--source", odd_dir, "--target", target, "--active-days", 60) == 0
    )
    assert run("snapshot", "--source", odd_dir, "--target", target) == 0
    return target


def test_each_layer_is_stored_in_its_schema(target):
    table_counts = {
        schema.name: len(list(schema.iterdir())) for schema in target.iterdir()
    }
    assert (
        table_counts.items()
        >= {
            "analytics_staging": 5,
            "analytics_marts": 4,
            "analytics_snapshots": 3,
        }.items()
    )


def test_sql_command_reads_stored_tables(spark, target, odd_dir, tmp_path):
    statement = "SELECT * EXCEPT (changed_at) FROM mart_customer_lifetime_value"
    assert (
        run("sql", statement, "--target", target, "--output", tmp_path / "result") == 0
    )
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert_matches_sql(
        result_df, expected_sql.MART_CUSTOMER_LIFETIME_VALUE_60D, odd_dir
    )


def test_exit_code_reflects_blocking_check_failures(target, odd_dir):
    assert run("check", "--target", target) == 1
    assert (
        run(
            "check",
            "--target",
            target,
            "--select",
            "stg_users",
            "--default-severity",
            "warn",
        )
        == 0
    )
    assert run("freshness", "--source", odd_dir) == 0
    assert run("freshness", "--source", odd_dir, "--run-at", "2026-02-01") == 1
    assert run("privacy", "--target", target) == 0


@pytest.mark.parametrize(
    ("arguments", "status", "stored"),
    [
        ("follow", 0, 9),
        ("release --merge", 1, 8),
        ("quarantine", 0, 13),
        ("scheduled", 1, 15),
        ("stream load-monitor --files-per-batch 1", 0, 1),
    ],
)
def test_commands_write_expected_number_of_tables(
    spark, empty_dir, tmp_path, arguments, status, stored
):
    """Empty sources have no revenue to reconcile, so ``release`` does not publish the monthly mart."""
    assert (
        run(*arguments.split(), "--source", empty_dir, "--target", tmp_path) == status
    )
    assert len(Warehouse(spark, tmp_path).tables()) == stored


@pytest.mark.parametrize(
    ("arguments", "printed"),
    [
        (
            "metrics revenue orders --by brand --grain year --where country=Germany|Spain age=0..50",
            "|2025-01-01",
        ),
        ("metrics revenue --grain month --to-date year", "|2025-12-01"),
        ("violations accepted_values --model stg_orders", "On-Hold"),
        ("prices 3", "price_change"),
        ("report stuck-orders", "days_waiting"),
        ("learn revenue-forecast", "absolute_error"),
        ("profile", "decimal(18,2)"),
        ("document", "column_description"),
        ("register", "analytics_snapshots.snp_orders"),
        ("unused", "month=0"),
    ],
)
def test_commands_print_results_to_stdout(target, capsys, arguments, printed):
    assert run(*arguments.split(), "--target", target) == 0
    assert printed in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("metrics profit", "unknown metric"),
        ("violations not_null", "39 checks match"),
        ("report revenue-bridge", "needs the source folder"),
        ("build --source /no/such/folder", "PATH_NOT_FOUND"),
    ],
)
def test_invalid_arguments_print_error_message(target, capsys, arguments, complaint):
    assert run(*arguments.split(), "--target", target) == 2
    assert complaint in capsys.readouterr().err


@pytest.fixture(scope="module")
def report(request, spark, target, odd_dir):
    def count_rows(name):
        return len(
            run_report(
                name, Warehouse(spark, target), CLOSING_RUN, Sources(spark, odd_dir)
            ).collect()
        )

    with side_by_side(request, count_rows) as get_result:
        yield get_result


@pytest.mark.parametrize("name", REPORTS)
def test_every_report_runs_on_stored_tables(report, name):
    assert report(name=name) > 0
