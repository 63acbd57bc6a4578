"""The order stream keeps what it knows of an order across restarts, on disk. All orders are made up for the test."""

from ledgerflow.streaming import incremental as inc

PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def test_resent_order_after_restart(spark, tmp_path):
    incoming, lake, checkpoint = (tmp_path / name for name in ("incoming", "lake", "checkpoint"))
    incoming.mkdir()
    times = spark.sql("select * from values ('Orders_1.csv', timestamp_ntz'2024-01-01 02:00:00'), "
                      "('Orders_2.csv', timestamp_ntz'2024-01-02 02:00:00') as t(file_name, ingested_at)")
    head = "order_id,customer_id,order_date,order_status,channel\n"
    before = spark.conf.get(PROVIDER, None)
    for name, rows in (("Orders_1.csv", "O1,C1,2024-01-01,open,web\nO2,C2,2024-01-01,open,web\n"),
                       ("Orders_2.csv", "O1,C1,2024-01-01,shipped,web\n")):
        (incoming / name).write_text(head + rows)
        inc.stream_dedup_orders(spark, str(incoming), str(lake), str(checkpoint), times)
    found = {(r.order_id, r.order_status, r.copies) for r in inc.orders_latest(spark, str(lake)).collect()}
    assert found == {("O1", "Shipped", 2), ("O2", "Open", 1)}
    assert "RocksDBStateStoreProvider" in (checkpoint / "offsets" / "0").read_text()
    assert spark.conf.get(PROVIDER, None) == before
