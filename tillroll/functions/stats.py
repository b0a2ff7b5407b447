"""Statistical column functions evaluated inside the plan."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def student_t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided tail probability of Student's t with ``df`` degrees of freedom at |t|.

    P(|T| > |t|) = I_x(df/2, 1/2) with x = df / (df + t^2), the regularized incomplete
    beta function, evaluated by Commons Math on the JVM. Null inputs give null.
    """
    x = df / (df + t * t)
    value = F.call_function(
        "try_reflect",
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x.cast("double"),
        (df / 2).cast("double"),
        F.lit(0.5).cast("double"),
    )
    return F.when(t.isNotNull() & df.isNotNull(), value.cast("double"))


def welch_statistics(n_a: Column, mean_a: Column, var_a: Column,
                     n_b: Column, mean_b: Column, var_b: Column) -> tuple[Column, Column]:
    """Welch's t statistic and two-sided p-value from per-sample count, mean, variance.

    Null when a sample has fewer than two observations or the pooled standard error is 0.
    """
    u = var_a / n_a
    v = var_b / n_b
    ok = (n_a >= 2) & (n_b >= 2) & ((u + v) > 0)
    t = F.when(ok, (mean_a - mean_b) / F.sqrt(u + v))
    dof = F.when(ok, (u + v) * (u + v) / (u * u / (n_a - 1) + v * v / (n_b - 1)))
    return t, student_t_two_sided_p(t, dof)
