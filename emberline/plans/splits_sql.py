"""DuckDB SQL equivalents of the jobs in :mod:`emberline.plans.splits` that do not use random sampling."""

CLASS_WEIGHTS = """
    WITH labelled AS (
        SELECT row_no, target_risk_class AS label FROM risk_cases WHERE target_risk_class BETWEEN 1 AND 10
    ),
    weights AS (
        SELECT label, (sum(count(*)) OVER () / (count(*) OVER () * count(*)))::DOUBLE AS balanced_weight
        FROM labelled GROUP BY label
    )
    SELECT row_no, label, balanced_weight,
        balanced_weight / (SELECT (sum(balanced_weight) + 10 - count(*)) / 10 FROM weights) AS normalised_weight
    FROM labelled JOIN weights USING (label)"""
