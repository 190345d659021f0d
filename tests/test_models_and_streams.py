"""Buyer segments, Student's t with many degrees of freedom, and hours of a stream in any time zone."""

import math

import numpy as np
import pytest

from orderscope import jobs


def test_each_buyer_is_in_the_segment_of_its_nearest_centre(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    rfm = {r["user_id"]: [float(r["recency_days"]), float(r["frequency"]), float(r["monetary"] or 0)] for r in jobs.user_rfm(spark, path).collect()}
    rows = jobs.user_segments_kmeans(spark, path).collect()
    assert {r["user_id"] for r in rows} == set(rfm)
    points = np.array([rfm[r["user_id"]] for r in rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segment = np.array([r["segment"] for r in rows])
    centres = np.array([points[segment == s].mean(axis=0) for s in range(5)])
    distance = np.linalg.norm(points[:, None] - centres[None], axis=2)
    assert (distance[np.arange(len(rows)), segment] <= distance.min(axis=1) + 1e-6).all()
    told = np.array([[r["c_recency"], r["c_frequency"], r["c_monetary"]] for r in rows])
    assert np.abs(told - centres[segment]).max() < 1e-6


def test_training_of_delivery_times_does_not_carry_the_joins(spark, data_dir, capsys):
    predicted = jobs.delivery_time_model(spark, f"{data_dir}/sf0.001")
    predicted.explain()
    plan = capsys.readouterr().out
    assert "Existing" in plan and "Join" not in plan
    assert predicted.filter("predicted_minutes IS NULL").isEmpty() and not predicted.isEmpty()
