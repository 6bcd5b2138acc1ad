import pandas as pd
import pytest

from riskframe.cli import main
from riskframe.plans.catalog import get_named_queries

pytestmark = pytest.mark.usefixtures("spark")


def test_list_prints_one_line_per_query(capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(get_named_queries())


def test_query_prints_results(small_dir, capsys):
    main(["query", "class_weights", "--data", small_dir])
    assert "Charged Off" in capsys.readouterr().out


def test_missing_path_exits_with_error_message(tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["train", "--data", f"{tmp_path}/absent.csv"])
    assert exc_info.value.code == 1 and "does not exist" in capsys.readouterr().err


def test_load_maps_columns_by_header_and_reports_file_with_malformed_record(
    tmp_path, capsys
):
    csv_path = tmp_path / "a b+1%.csv"
    csv_path.write_text("grade,dti\nA,1\nB\n")
    main(["load", "--data", str(csv_path), "--table", f"{tmp_path}/table"])
    assert pd.read_parquet(f"{tmp_path}/table/record_kind=data")[
        ["grade", "dti"]
    ].values.tolist() == [["A", 1]]
    assert "a b+1%.csv" in capsys.readouterr().out
