"""The command-line runner lists the queries and writes a query's result."""

from __future__ import annotations

from fareindex.run import available_queries, main


def test_list_names_every_query(capsys):
    main(["--list"])
    names = capsys.readouterr().out.split()
    assert set(names) == set(available_queries())
    assert {"compute_route_index", "stream_z_alerts", "flag_duplicates", "route_map"} <= set(names)


def test_run_writes_csv(spark, tables_small, tmp_path):
    out = tmp_path / "top_routes"
    main(["top_routes", tables_small, "--master", "local[2]", "--output", str(out), "--format", "csv"])
    back = spark.read.option("header", "true").csv(str(out))
    assert back.columns == ["rank", "origin", "destination", "index_value"]
    assert back.count() == 10
