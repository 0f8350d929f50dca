"""Plain NumPy versions of the clustering rules, over tables read without Spark."""

from __future__ import annotations

import hashlib
import os
import re

import duckdb
import numpy as np

ENCOUNTER_FEATURES = [
    "time_in_hospital",
    "num_lab_procedures",
    "num_procedures",
    "num_medications",
    "number_outpatient",
    "number_emergency",
    "number_inpatient",
    "number_diagnoses",
]
NUMBER = re.compile(r"[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)")


def table(root: str, name: str, columns: str = "*") -> list[tuple]:
    path = f"{root}/{name}.parquet"
    return duckdb.sql(f"SELECT {columns} FROM '{path + '/*.parquet' if os.path.isdir(path) else path}'").fetchall()


def cell(text: str | None) -> float | None:
    """The number in a text cell, or None."""
    trimmed = (text or "").strip(" ")
    return float(np.float32(trimmed)) if NUMBER.fullmatch(trimmed) else None


def current_encounters(root: str, *columns: str) -> dict[int, tuple]:
    """encounter_id -> (features, other columns) of the newest record; bad cells are None."""
    newest: dict[int, tuple] = {}
    for key, recorded, *rest in table(root, "encounters", ", ".join(["encounter_id", "recorded_at", *ENCOUNTER_FEATURES, *columns])):
        if key not in newest or recorded > newest[key][0]:
            newest[key] = recorded, [cell(c) for c in rest[:8]], rest[8:]
    return {key: (features, *rest) for key, (_, features, rest) in newest.items()}


def draw(points: np.ndarray, k: int, seed: int = 42) -> np.ndarray:
    """The start centroids of finite float32 points."""
    low, high = points.min(0), points.max(0)
    u = [[int(hashlib.md5(f"{seed}:{i}:{j}".encode()).hexdigest()[:6], 16) / 2**24 for i in range(points.shape[1])] for j in range(k)]
    return low + (high - low) * np.array(u, np.float32)


def distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.sqrt(((centroids[None] - points[:, None]).astype(np.float64) ** 2).sum(-1))


def lloyd(points: np.ndarray, centroids: np.ndarray, updates: int) -> np.ndarray:
    """The centroids after ``updates`` updates over finite float32 points."""
    for _ in range(updates):
        owner = distances(points, centroids).argmin(1)
        means = [points[owner == j].astype(np.float64).sum(0) / max(1, (owner == j).sum()) for j in range(len(centroids))]
        if np.array_equal(np.array(means, np.float32), centroids):
            break
        centroids = np.array(means, np.float32)
    return centroids
