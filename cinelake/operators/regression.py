"""Linear regression from summed statistics, with predictions that leave each row's own target out."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 20


def with_prediction(rows: DataFrame, key: str, features: list[Column], target: Column, out: str, folds: int = FOLDS, ridge: float = 1.0) -> DataFrame:
    """``rows`` with the predicted ``target`` of each one in ``out``.

    Rows are dealt into ``folds`` by their key, and each is predicted by the line fitted to the known targets of the
    other folds, so its own target never enters. ``features`` must not be null; a constant is added. The penalty
    ``ridge`` pulls towards a prediction of 0, which is also what comes out when no target is known.

    One aggregation sums the products of the features for each fold. Only those sums, whose number depends on the
    number of features alone, reach the driver.
    """
    terms = [F.lit(1.0), *features]
    size = len(terms)
    fold = F.pmod(F.xxhash64(key), F.lit(folds))
    sums = [F.sum(a * b) for k, a in enumerate(terms) for b in [*terms[k:], target]]
    found = {x[0]: x[1:] for x in rows.where(target.isNotNull()).groupBy(fold).agg(*sums).collect()}

    lines = []
    for left_out in range(folds):
        products, answers = ridge * np.eye(size), np.zeros(size)
        for _, values in (x for x in sorted(found.items()) if x[0] != left_out):
            values = iter(values)
            for i in range(size):
                for j in range(i, size):
                    products[i, j] += (value := next(values))
                    products[j, i] += value if i != j else 0
                answers[i] += next(values)
        lines.append(np.linalg.solve(products, answers).tolist())
    line = F.get(F.array(*[F.array(*map(F.lit, x)) for x in lines]), fold)
    return rows.withColumn(out, sum((F.get(line, F.lit(k)) * x for k, x in enumerate(terms)), F.lit(0.0)))
