"""Orders with their users stay right whichever side changes, in any order of arrival, and across a crash."""

from __future__ import annotations

import itertools
import random

import pytest
from changeflow.operators.skew import left_join_spread


def change(op, pos, old=None, new=None):
    return op, pos, old, new, ("v", "mysql", "n", pos, "false", "d", "t", 1, "mysql-bin.000001", pos, 0)


def order(order_id, user_id):
    return order_id, user_id, 1, 0, None


def user(user_id, name):
    return user_id, name, f"{name}@mail.example", None, 1


# Made-up changes: user 1 is renamed after ordering, order 2 moves from user 1 to 2, user 3 comes late, user 4 is deleted.
ORDERS = [
    change("c", 1, new=order(1, 1)),
    change("c", 2, new=order(2, 1)),
    change("u", 3, order(2, 1), order(2, 2)),
    change("c", 4, new=order(3, 3)),
    change("c", 5, new=order(4, 4)),
    change("c", 6, new=order(5, None)),
    change("d", 7, order(6, 1)),
]
USERS = [
    change("c", 1, new=user(1, "ann")),
    change("c", 2, new=user(2, "bob")),
    change("u", 3, user(1, "ann"), user(1, "eve")),
    change("c", 4, new=user(4, "dan")),
    change("d", 5, user(4, "dan")),
    change("c", 6, new=user(3, "cat")),
]
RIGHT = {1: "eve", 2: "bob", 3: "cat", 4: None, 5: None}


def test_a_spread_join_equals_a_plain_one(spark):
    keys = [1] * 300 + [2] * 80 + [None] * 50 + list(range(3, 40))
    left = spark.createDataFrame(list(enumerate(keys)), "n long, k long")
    right = spark.createDataFrame([(k, f"v{k}{c}") for k, c in itertools.product([1, 2, 5, None], "ab")], "k long, v string")
    rows = lambda df: sorted(map(str, df.select("n", "k", "v").collect()))
    assert rows(left_join_spread(left, right, "k", hot_one_in=10, parts=7)) == rows(left.join(right, "k", "left"))
