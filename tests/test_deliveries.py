"""Importing deliveries with broken rows, on files made up for these tests."""

from __future__ import annotations

import os

from shopledger.plans.deliveries import delivery_report, import_delivery

HEADER = "order_id,customer_id,price,quantity,product,order_date\n"


def _delivery(folder, name, rows):
    os.makedirs(os.path.join(folder, name), exist_ok=True)
    with open(os.path.join(folder, name, "part.csv"), "w", encoding="utf-8") as out:
        out.write(HEADER + "".join(f"{r}\n" for r in rows))
    return os.path.join(folder, name)


def test_broken_rows_are_set_aside_as_delivered(spark, scratch_dir):
    rows = ['1,5,2.5,2,"Lamp, 5"" É",2024-01-02', "1,5,2.5,2,\"Lamp, 5\"\" É\",2024-01-02", "2,,,,NA,", "3,5,n/a,2,Lamp,2024-01-02",
            "4,5,1.0,2", "5,5,1.0,2,Lamp,2024-01-02,x", "6,5,1.0,2,Lamp,soon"]
    out = os.path.join(scratch_dir, "out")
    source = _delivery(scratch_dir, "january", rows)
    for _ in range(2):
        import_delivery(spark, "january", source, out)
        import_delivery(spark, "empty", _delivery(scratch_dir, "empty", []), out)
        assert sorted(map(tuple, delivery_report(spark, out).collect())) == [("empty", 0, 0, 0, 0.0), ("january", 7, 4, 2, 5.0)]
    sales = spark.read.parquet(os.path.join(out, "sales", "delivery=january")).collect()
    assert sorted((r.order_id, r.product, r.price) for r in sales) == [(1, 'Lamp, 5" É', 2.5), (2, "NA", None)]
    broken = {r.delivered_row: r.reason for r in spark.read.parquet(os.path.join(out, "quarantine", "delivery=january")).collect()}
    assert broken == dict(zip(rows[3:], ["value does not fit its column", *["wrong number of fields"] * 2, "value does not fit its column"]))
    import_delivery(spark, "january", _delivery(scratch_dir, "january", rows[:3]), out)  # mended files
    assert ("january", 3, 0, 2, 5.0) in [tuple(r) for r in delivery_report(spark, out).collect()]
