"""Order lines and lost changes on small made-up feeds."""

from __future__ import annotations

import datetime
from decimal import Decimal

from changeflow.plans import cdc, orders
from tests.conftest import rows_of


def test_reasons_of_lost_changes(spark, feed):
    feed.change("r", "item", 4, after={"id": 1, "v": "a", "w": None})
    feed.change("u", "item", 10, before={"id": 1, "v": "a", "w": None}, after={"id": 1, "v": "b"})  # continues
    feed.change("u", "item", 10, before={"id": 1, "v": "a", "w": None}, after={"id": 1, "v": "b"}, ts_ms=2000)  # captured again
    feed.change("u", "item", 30, file_no=2, before={"id": 1, "v": "c", "w": 5}, after={"id": 1, "v": "d"})  # in another file
    feed.change("c", "item", 40, file_no=2, after={"id": 1, "v": "d"})
    feed.change("d", "item", 50, file_no=3, before={"id": 1, "v": "d", "new": 1})  # a new column is no difference
    feed.change("d", "item", 60, file_no=3, before={"id": 1, "v": "d"})
    feed.change("c", "item", 70, file_no=3, after={"id": 1, "v": 1.5})
    feed.change("u", "item", 80, file_no=3, before={"id": 1, "v": 1.5}, after={"id": 1, "v": None})
    feed.change("u", "item", 90, file_no=3, before={"id": 1, "v": "x"}, after={"id": 1, "v": None})
    feed.change("u", "item", 5, before={"id": 2, "v": "a"}, after={"id": 2})
    feed.change("u", "item", 5, before={}, after={}, key=None)
    got = rows_of(cdc.cdc_lost_changes(spark, feed.write()), "key", "file_no", "pos", "op", "reason")
    one, two = '{"id": 1}', '{"id": 2}'
    assert got == [(one, 2, 30, "u", "differs"), (one, 2, 40, "c", "exists"), (one, 3, 60, "d", "unseen"),
                   (one, 3, 90, "u", "differs"), (two, 1, 5, "u", "unseen")]


def test_lines_find_their_parents_of_the_time(spark, feed):
    feed.change("r", "sku_info", 4, after={"id": 7, "sku_name": "old ", "price": "ECw8", "tm_id": 1})
    feed.change("r", "base_trademark", 4, row=3, after={"id": 1, "tm_name": "Brand"})
    feed.change("r", "order_detail", 4, after={"id": 1, "order_id": 5, "sku_id": 7, "sku_num": 2, "split_total_amount": "AIA="})
    feed.change("u", "sku_info", 20, after={"id": 7, "sku_name": "new", "price": "/w==", "tm_id": 2}, before={"id": 7})
    feed.change("c", "order_detail", 30, after={"id": 2, "order_id": 5, "sku_id": 7, "sku_num": 1, "split_total_amount": None})
    feed.change("c", "base_trademark", 40, after={"id": 2, "tm_name": "Late"})
    feed.change("u", "order_detail", 50, before={"id": 2}, after={"id": 2, "order_id": 5, "sku_id": 7, "sku_num": 9})
    feed.change("d", "sku_info", 55, before={"id": 7})
    feed.change("c", "order_detail", 60, file_no=2, after={"id": 3, "order_id": 6, "sku_id": 7, "sku_num": 1})
    feed.change("c", "order_detail", 61, file_no=2, after={"id": 4, "order_id": 6, "sku_id": None})
    feed.change("d", "order_detail", 70, file_no=2, before={"id": 4})
    feed.change("u", "order_detail", 80, file_no=2, before={"id": 5}, after={"id": 5, "order_id": 6, "sku_id": 99})
    feed.change("u", "order_info", 90, file_no=2, before={"id": 5}, after={"id": 5, "user_id": 3, "province_id": 8, "order_status": "paid"})
    found = orders.order_line_wide_job(spark, feed.write())
    assert rows_of(found, "id", "sku_num", "sku_name", "list_price", "brand", "user_id", "order_status") == [
        (1, 2, "old ", Decimal("10599.00"), "Brand", 3, "paid"), (2, 9, "new", Decimal("-0.01"), None, 3, "paid"),
        (3, 1, "new", Decimal("-0.01"), "Late", None, None), (5, None, None, None, None, None, None)]
    first = found.where("id = 1").first()
    assert first["line_amount"] == Decimal("1.28")
    assert first["ordered_at"].replace(tzinfo=None) == datetime.datetime.fromtimestamp(1793577600, datetime.timezone.utc).replace(tzinfo=None)
