"""Legends that each micro-batch of bars updates."""

from datetime import datetime, timedelta

from tickbar.schemas import BAR_VERSION_SCHEMA
from tickbar.sources.legend_table import legend_sink, read_legends


def test_legends_follow_revised_and_repeated_batches(spark, tmp_path):
    """Invented bars: one shrinks in a later batch, one loses its price, and a batch lands twice."""
    root, late = str(tmp_path / "legends"), datetime(2024, 6, 3, 23, 59)

    def bars(*rows):
        full = [{"window_start": t, "window_end": t + timedelta(minutes=1), "symbol": s, "average_price": p, "total_volume": v, "price_swing_pct": w, "is_anomaly": False} for t, s, p, v, w in rows]
        return spark.createDataFrame([{f.name: row.get(f.name) for f in BAR_VERSION_SCHEMA.fields} for row in full], BAR_VERSION_SCHEMA).drop("batch_id")

    def legends(first="2024-06-03", last="2024-06-04"):
        return {r.symbol: tuple(r)[1:] for r in read_legends(spark, root, first, last).collect()}

    land, after = legend_sink(root), late + timedelta(minutes=1)
    first = bars((late, "A", 9.0, 5.0, 3.0), (late - timedelta(minutes=1), "A", 4.0, 1.0, 0.5), (late, "B", 1.0, None, None))
    land(first, 0)
    assert legends() == {"A": (2, 9.0, 9.0, 4.0, 6.0, 3.0), "B": (1, 1.0, 1.0, 1.0, None, None)}
    land(bars((late, "A", 3.0, 2.0, 0.1), (after, "A", None, 7.0, float("inf"))), 1)
    for _ in range(2):
        assert legends()["A"] == (3, None, 4.0, 3.0, 10.0, float("inf"))
        assert legends(last="2024-06-03")["A"] == (2, 3.0, 4.0, 3.0, 3.0, 0.5)
        land(first, 0)  # a restart repeats the batch
    assert legends("2024-06-05", "2024-06-06") == {}
