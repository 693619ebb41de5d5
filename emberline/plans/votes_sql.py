"""DuckDB SQL equivalents of the jobs in :mod:`emberline.plans.votes`."""

from emberline.plans.cells_sql import is_probability, level

VALID_SCORES_CTE = f"""
    usable AS (
        SELECT DISTINCT *, list_position(probs, list_max(probs)) AS predicted,
            split IS NOT NULL AND true_class BETWEEN 1 AND 10 AS is_rated
        FROM voter_scores
        WHERE model_no IN (1, 2, 3) AND len(probs) = 10 AND len([p FOR p IN probs IF {is_probability("p")}]) = 10
    )"""

VOTED_CASES_CTE = f"""
    {VALID_SCORES_CTE},
    voted AS (
        SELECT case_id, a.split, a.true_class, a.is_rated, a.probs AS probs_1, b.probs AS probs_2, c.probs AS probs_3,
            [a.predicted, b.predicted, c.predicted] AS votes,
            IF(b.predicted = c.predicted, b.predicted, a.predicted) AS winner,
            (4 - list_unique(votes))::INT AS winning_votes,
            [(a.probs[n] + b.probs[n] + c.probs[n]) / 3 FOR n IN range(1, 11)] AS means,
            greatest(a.scored_at, b.scored_at, c.scored_at) AS decided_at
        FROM usable a JOIN usable b USING (case_id) JOIN usable c USING (case_id)
        WHERE a.model_no = 1 AND b.model_no = 2 AND c.model_no = 3
    )"""

MAJORITY_VOTE = f"""
    WITH {VOTED_CASES_CTE}
    SELECT case_id, votes, winner AS risk_class, winning_votes / 3 AS agreement, list_max(means) AS confidence,
        {level("winner")} AS risk_level
    FROM voted"""

VOTE_DETAILS = f"""
    WITH {VOTED_CASES_CTE}
    SELECT case_id, risk_class, probs_1[risk_class] AS p_model_1, probs_2[risk_class] AS p_model_2,
        probs_3[risk_class] AS p_model_3, means[risk_class] AS p_mean,
        len([vote FOR vote IN votes IF vote = risk_class])::INT AS n_votes, winner = risk_class AS is_voted
    FROM (SELECT *, unnest(range(1, 11))::INT AS risk_class FROM voted)"""

VOTE_ACCURACY = f"""
    WITH {VOTED_CASES_CTE}
    SELECT split, winning_votes, count(*) AS n_cases, avg((winner = true_class)::INT) AS accuracy_vote,
        avg((votes[1] = true_class)::INT) AS accuracy_model_1, avg((votes[2] = true_class)::INT) AS accuracy_model_2,
        avg((votes[3] = true_class)::INT) AS accuracy_model_3
    FROM voted WHERE is_rated GROUP BY split, winning_votes"""
