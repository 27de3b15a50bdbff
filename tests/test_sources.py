"""Readers: declared schemas, CSV exports with camelCase headers, and a CSV round trip."""

from gamelens.sources import SCHEMAS, read_csv, read_game_csv, read_table
from gamelens.sources.tables import write_csv
from gamelens.sources.tables import snake_case


def test_snake_case():
    assert snake_case("userSessionId") == "user_session_id"
    assert snake_case("timestamp") == "ts"
    assert snake_case("isHit") == "is_hit"
    assert snake_case("price") == "price"


def test_declared_schema_is_applied(spark, sf_dir):
    df = read_table(spark, sf_dir, "buy_clicks")
    assert df.schema == SCHEMAS["buy_clicks"]


def test_game_csv_export_is_typed_by_name(spark, tmp_path):
    # A made-up export with the columns in another order and one unknown column.
    path = tmp_path / "buy-clicks.csv"
    path.write_text("timestamp,txId,userSessionId,teamId,userId,buyId,price,channel\n"
                    "2016-05-26 15:36:54,1,5974,9,1300,2,3.0,web\n"
                    "2016-05-26 15:36:54,2,5974,9,,4,NaN,\n")
    df = read_game_csv(spark, str(path), "buy_clicks")
    assert df.columns == ["tx_id", "ts", "user_session_id", "team_id", "user_id", "buy_id", "price", "channel"]
    assert df.schema["user_id"].dataType == SCHEMAS["buy_clicks"]["user_id"].dataType
    rows = sorted(df.collect(), key=lambda r: r.tx_id)
    assert rows[0].user_id == 1300 and rows[0].price == 3.0 and rows[0].channel == "web"
    assert rows[1].user_id is None and rows[1].price != rows[1].price
    assert str(rows[0].ts) == "2016-05-26 15:36:54"


def test_csv_round_trip(spark, odd_dir, tmp_path):
    src = read_table(spark, odd_dir, "game_clicks")
    out = str(tmp_path / "clicks")
    write_csv(src, out)
    back = read_csv(spark, out, SCHEMAS["game_clicks"])
    assert sorted(map(repr, back.collect())) == sorted(map(repr, src.collect()))
