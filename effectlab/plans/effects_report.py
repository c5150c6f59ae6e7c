"""Fitting, scoring, tuning and validating the sequential effects model.

The recipe follows the working set's ``train``/``test``/``validation``
labels: stages keyed on the home-win flag and five box-score spreads, a
seventh stage keyed on player points for the high-scorer cohort, a shrinkage
penalty tuned on the test cohort, and a final score on validation rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from effectlab.functions.columns import fill_missing, rmse
from effectlab.operators.effects import (EffectsFit, Stage, attach_effects, counted_rows, effect_rows, fit_effects, fit_mean,
                                        prediction_array, stage_prediction)
from effectlab.plans.working_set import TARGET, WorkingSet, build_model_set, cohort_predicate
from effectlab.session import Workspace, file_signature, literal_rows
from effectlab.sources.readers import source_path

STAGE_KEYS = ("HOME_TEAM_WINS", "FG_PCT_spread", "FG3_PCT_spread", "FT_PCT_spread", "AST_spread", "REB_spread")
COHORT_KEY = "PTS"
RATE_KEYS = ("FG_PCT_spread", "FG3_PCT_spread", "FT_PCT_spread")

# The penalty grid: 0 to 3 in steps of 0.1 (31 values).
PENALTY_GRID = tuple(i / 10 for i in range(31))


def team_stages(keys: Sequence[str] = STAGE_KEYS) -> list[Stage]:
    return [Stage(k) for k in keys]


def seven_stages(cohort_subtract: tuple[int, ...] | None = None) -> list[Stage]:
    """Six team-level stages plus the cohort stage keyed on player points."""
    return team_stages() + [Stage(COHORT_KEY, where=cohort_predicate(), subtract=cohort_subtract)]


def source_fingerprint(spark: SparkSession, data_dir: str) -> tuple[str, ...]:
    return tuple(file_signature(spark, source_path(data_dir, t)) for t in ("games", "games_details"))


def fit_on_training_rows(ws: WorkingSet, stages: Sequence[Stage | str], penalties: Sequence[float] = (0.0,),
                         store: Workspace | None = None, name: str = "effects", rounded: dict[str, Column] | None = None) -> EffectsFit:
    """Fit ``stages`` on the training rows, ``rounded`` replacing some of their keys.

    The players of a game differ in no team-level key, so the rows are stored once as
    counts.  Player points tell them apart within the high-scorer cohort only.
    """
    points = F.when(cohort_predicate(), F.col(COHORT_KEY))
    train = ws.workspace.reuse_or_write("training_counts", lambda: counted_rows(
        ws.train.withColumn(COHORT_KEY, points), (TARGET, *STAGE_KEYS, COHORT_KEY)))
    return fit_effects(train.withColumns(rounded or {}), TARGET, stages, penalties, store=store or ws.workspace, name=name, weight="_n")


def fit_team_model(ws: WorkingSet, penalties: Sequence[float] = (0.0,), store: Workspace | None = None,
                   name: str = "effects") -> EffectsFit:
    return fit_on_training_rows(ws, team_stages(), penalties, store, name)


def _one_row_rmse(df: DataFrame, prediction) -> DataFrame:
    return df.agg(rmse(TARGET, prediction).alias("rmse"), F.count(F.lit(1)).alias("n"))


# ---------------------------------------------------------------- baselines


def mean_baseline_of(ws: WorkingSet) -> DataFrame:
    mu, _ = fit_mean(ws.train, TARGET)
    return ws.test.agg(F.lit(mu).alias("mu"), rmse(TARGET, F.lit(mu)).alias("rmse"),
                       F.count(F.lit(1)).alias("n"))


def mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training mean of the spread as the prediction for every test row, and its error."""
    return mean_baseline_of(build_model_set(spark, data_dir))


def group_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage-one effect table: mean residual about the training mean per home-win value."""
    ws = build_model_set(spark, data_dir)
    fit = fit_on_training_rows(ws, ["HOME_TEAM_WINS"], name="group_effect")
    return fit.tables[0].select(F.col("_k").alias("HOME_TEAM_WINS"), F.col("effect")[0].alias("effect"),
                                F.col("n").cast("long").alias("n"))


def shrunk_effect(spark: SparkSession, data_dir: str, penalty: float = 3.0) -> DataFrame:
    """Shrunken field-goal-spread effects after a shrunken home-win stage."""
    ws = build_model_set(spark, data_dir)
    fit = fit_on_training_rows(ws, ["HOME_TEAM_WINS", "FG_PCT_spread"], (penalty,), name="shrunk_effect")
    return fit.tables[1].select(F.col("_k").alias("FG_PCT_spread"), F.col("effect")[0].alias("effect"),
                                F.col("n").cast("long").alias("n"))


# ------------------------------------------------------------ six-stage model


def model_store(spark: SparkSession, data_dir: str) -> Workspace:
    """Where the six-stage model of the tables below ``data_dir`` is stored.

    The folder is named after the source files, so the same tables always
    find the same stored model and a changed table gets a new one.
    """
    return Workspace.stable(spark, "effects-model", *source_fingerprint(spark, data_dir))


def stored_team_model(spark: SparkSession, data_dir: str) -> EffectsFit:
    """The stored six-stage model, fitted first if an earlier run did not finish it.

    A stopped fit resumes from its last finished stage.
    """
    return fit_team_model(build_model_set(spark, data_dir), store=model_store(spark, data_dir))


def fit_effects_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six sequential stages on the training rows, each stage's table stored."""
    return effect_rows(stored_team_model(spark, data_dir))


def effects_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six-stage model as rows of (stage, key, effect, n), stage 0 holding the mean."""
    ws = build_model_set(spark, data_dir)
    return effect_rows(fit_team_model(ws))


def score_rows(rows: DataFrame, fit: EffectsFit, stages: Sequence[int], on_unseen: str = "mean",
               offset: float = 0.0, slot: int = 0) -> DataFrame:
    attached = attach_effects(rows, fit, stages)
    pred, unseen = stage_prediction(fit, stages, slot, on_unseen, offset)
    return attached.withColumns({"prediction": pred, "unseen": unseen})


def effects_predict_of(ws: WorkingSet, fit: EffectsFit | None = None) -> DataFrame:
    fit = fit or fit_team_model(ws)
    scored = score_rows(ws.test.select("row_key", *STAGE_KEYS, TARGET), fit, range(6))
    return scored.select("row_key", TARGET, "prediction", "unseen")


def effects_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows scored by the six-stage model; an unseen key falls back to the mean."""
    return effects_predict_of(build_model_set(spark, data_dir))


def rmse_of_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root mean squared error of the six-stage predictions, null if any is missing."""
    return _one_row_rmse(effects_predict(spark, data_dir), F.col("prediction"))


def effect_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test row's effect at every stage key; null where the key was not seen in training."""
    ws = build_model_set(spark, data_dir)
    fit = fit_team_model(ws)
    attached = attach_effects(ws.test.select("row_key", *STAGE_KEYS), fit, range(6))
    return attached.select("row_key", *[F.col(f"_b{j}")[0].alias(f"b{j + 1}") for j in range(6)])


def fill_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 1-2 predictions where an unseen key gave null, with nulls replaced by the mean."""
    ws = build_model_set(spark, data_dir)
    fit = fit_team_model(ws)
    scored = score_rows(ws.test.select("row_key", *STAGE_KEYS, TARGET), fit, [0, 1], on_unseen="null")
    return scored.select("row_key", TARGET, fill_missing("prediction", fit.mu).alias("prediction"))


def fill_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-stage predictions where an unseen key adds nothing instead of discarding the rest."""
    ws = build_model_set(spark, data_dir)
    fit = fit_team_model(ws)
    scored = score_rows(ws.test.select("row_key", *STAGE_KEYS, TARGET), fit, range(6), on_unseen="zero")
    return scored.select("row_key", TARGET, "prediction")


def ladder(test: DataFrame, fit: EffectsFit, n_stages: int = 6) -> DataFrame:
    """Test error after each growing prefix of the stages, in one scan of ``test``.

    Every effect is attached once; the seven predictions are prefix sums of
    the same columns, and one aggregate computes all seven errors.
    """
    attached = attach_effects(test, fit, range(n_stages))
    aggs = [F.count(F.lit(1)).alias("n")]
    for j in range(n_stages + 1):
        pred, unseen = stage_prediction(fit, range(j), 0, "mean")
        aggs += [rmse(TARGET, pred).alias(f"rmse{j}"), F.count_if(unseen).alias(f"unseen{j}")]
    totals = attached.agg(*aggs)
    pairs = ", ".join(f"{j}, rmse{j}, unseen{j}" for j in range(n_stages + 1))
    return totals.select(F.expr(f"stack({n_stages + 1}, {pairs}) as (stages, rmse, n_unseen)"), "n").select(
        F.col("stages").cast("int").alias("stages"), "rmse", "n", F.col("n_unseen").cast("long").alias("n_unseen"))


def effects_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of the mean-only model and of each prefix of the six stages."""
    ws = build_model_set(spark, data_dir)
    return ladder(ws.test, fit_team_model(ws))


def rounded_key_effects(spark: SparkSession, data_dir: str, decimals: int = 3) -> DataFrame:
    """As the ladder, with rate spreads rounded (half away from zero) before grouping."""
    ws = build_model_set(spark, data_dir)
    rounded = {k: F.round(F.col(k), decimals) for k in RATE_KEYS}
    test = ws.test.withColumns(rounded)
    fit = fit_on_training_rows(ws, team_stages(), name="rounded_effects", rounded=rounded)
    return ladder(test, fit)


def unseen_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stage key, test rows whose key value never occurs in the training rows."""
    ws = build_model_set(spark, data_dir)
    parts = []
    for key, where in [(k, None) for k in STAGE_KEYS] + [(COHORT_KEY, cohort_predicate())]:
        train = ws.train if where is None else ws.train.where(where)
        test = ws.test if where is None else ws.test.where(where)
        seen = train.select(F.col(key).alias("_seen")).distinct().withColumn("_hit", F.lit(True))
        flagged = test.select(key).join(seen, F.col(key) == F.col("_seen"), "left")
        parts.append(flagged.agg(F.lit(key).alias("key_name"),
                                 F.count_if(F.col("_hit").isNull()).alias("unseen_rows"),
                                 F.count(F.lit(1)).alias("test_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -------------------------------------------------------- cohort and penalty


def cohort_effect_of(ws: WorkingSet, fit: EffectsFit | None = None) -> DataFrame:
    """Seventh stage fitted as written: its residual leaves out the rebound stage."""
    stages = seven_stages(cohort_subtract=(0, 1, 2, 3, 4))
    full = fit_on_training_rows(ws, stages, name="cohort_effect")
    cohort = ws.test.where(cohort_predicate())
    scored = score_rows(cohort, full, range(7), on_unseen="null")
    return scored.agg(rmse(TARGET, F.col("prediction")).alias("rmse"), F.count(F.lit(1)).alias("n"),
                      F.count_if(F.col("prediction").isNull()).alias("n_unseen"))


def cohort_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error on the test cohort of the six stages plus a player-points stage."""
    return cohort_effect_of(build_model_set(spark, data_dir))


def regularized_fit(spark: SparkSession, data_dir: str, penalty: float = 1.0) -> DataFrame:
    """All seven stages shrunk with one penalty, residuals using the shrunken earlier stages."""
    ws = build_model_set(spark, data_dir)
    fit = fit_on_training_rows(ws, seven_stages(), (penalty,), name="regularized")
    return effect_rows(fit)


def sweep_of(ws: WorkingSet, penalties: Sequence[float] = PENALTY_GRID) -> DataFrame:
    """Cohort test error for every penalty, all penalties fitted in the same passes."""
    fit = fit_on_training_rows(ws, seven_stages(), penalties, name="sweep")
    cohort = attach_effects(ws.test.where(cohort_predicate()), fit, range(7))
    preds, _ = prediction_array(fit, range(7), "null")
    scored = cohort.select(TARGET, preds.alias("_p"))
    aggs = [F.count(F.lit(1)).alias("n")] + [rmse(TARGET, F.col("_p")[s]).alias(f"r{s}")
                                             for s in range(len(penalties))]
    totals = scored.agg(*aggs)
    pairs = ", ".join(f"CAST({p!r} AS DOUBLE), r{s}" for s, p in enumerate(penalties))
    return totals.select(F.expr(f"stack({len(penalties)}, {pairs}) as (lambda, rmse)"), "n")


def penalty_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort test error of the seven-stage shrunken model for penalties 0 to 3."""
    return sweep_of(build_model_set(spark, data_dir))


def best_of(sweep: DataFrame) -> DataFrame:
    """The penalty with the smallest non-null error; the smaller penalty wins a tie."""
    best = (sweep.where(F.col("rmse").isNotNull())
            .agg(F.min_by(F.struct("lambda", "rmse"), F.struct("rmse", "lambda")).alias("b")))
    return best.where(F.col("b").isNotNull()).select("b.lambda", "b.rmse")


def best_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """The penalty chosen from the sweep."""
    return best_of(penalty_sweep(spark, data_dir))


def _chosen_penalty(best: DataFrame) -> float | None:
    row = best.first()  # at most one row
    return None if row is None else float(row["lambda"])


def final_validation_of(ws: WorkingSet, penalty: float | None, fit: EffectsFit | None = None) -> DataFrame:
    """Validation error of the unshrunken six stages with the penalty added as an offset."""
    schema = "lambda double, rmse double, n long"
    if penalty is None:
        return literal_rows(ws.rows.sparkSession, [], schema)
    fit = fit or fit_team_model(ws)
    scored = score_rows(ws.validation, fit, range(6), on_unseen="mean", offset=penalty)
    return scored.agg(F.lit(float(penalty)).alias("lambda"), rmse(TARGET, F.col("prediction")).alias("rmse"),
                      F.count(F.lit(1)).alias("n"))


def final_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation error of the six-stage model offset by the chosen penalty."""
    ws = build_model_set(spark, data_dir)
    return final_validation_of(ws, _chosen_penalty(best_of(sweep_of(ws))))


def final_validation_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation error of the six stages refitted with the chosen penalty."""
    ws = build_model_set(spark, data_dir)
    penalty = _chosen_penalty(best_of(sweep_of(ws)))
    if penalty is None:
        return literal_rows(spark, [], "lambda double, rmse double, n long")
    fit = fit_team_model(ws, (penalty,), name="refit")
    scored = score_rows(ws.validation, fit, range(6), on_unseen="mean")
    return scored.agg(F.lit(float(penalty)).alias("lambda"), rmse(TARGET, F.col("prediction")).alias("rmse"),
                      F.count(F.lit(1)).alias("n"))


def tune_and_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep, choose and validate; the error curve and the chosen penalty are stored."""
    ws = build_model_set(spark, data_dir)
    store = Workspace.fresh(spark, "tuning")
    sweep = store.write(sweep_of(ws), "curve")
    best = store.write(best_of(sweep), "chosen")
    chosen = best.first()  # at most one row
    validation = final_validation_of(ws, None if chosen is None else float(chosen["lambda"]))
    out = sweep.select(F.lit("sweep").alias("kind"), "lambda", "rmse", "n")
    if chosen is not None:
        n_cohort = sweep.first()["n"]
        out = out.unionByName(literal_rows(
            spark, [("best", float(chosen["lambda"]), chosen["rmse"], n_cohort)],
            "kind string, lambda double, rmse double, n long"))
    return out.unionByName(validation.select(F.lit("validation").alias("kind"), "lambda", "rmse", "n"))


# ---------------------------------------------------------------- reference SQL
#
# DuckDB statements of the same quantities, written independently of the
# DataFrame code above and used by the tests.  They extend the working-set
# common table expressions; the lambda table makes one chain serve every
# penalty of the grid.


def _chain_sql(keys: Sequence[str], penalty: str, prefix: str, source: str = "tr",
               cohort_last: bool = False, cohort_subtract: int | None = None) -> str:
    """Common table expressions ``<prefix>e1 .. <prefix>eK`` holding (lam, k, b, n)."""
    y = "CAST(PTS_spread AS DOUBLE)"
    parts = [f"{prefix}r0 AS (SELECT s.*, lam.lam, {y} - m.mu AS r FROM {source} s CROSS JOIN m CROSS JOIN {penalty} lam)"]
    for j, key in enumerate(keys, start=1):
        rows = f"{prefix}r{j - 1}"
        where = ""
        if cohort_last and j == len(keys):
            where = "WHERE PTS >= 40 AND HOME_TEAM_WINS = 1"
            if cohort_subtract is not None:
                rows = f"{prefix}r{cohort_subtract}"
        parts.append(f"{prefix}e{j} AS (SELECT lam, {key} AS k, sum(r) / (count(*) + lam) AS b, count(*) AS n "
                     f"FROM {rows} {where} GROUP BY lam, {key})")
        if j < len(keys):
            parts.append(f"{prefix}r{j} AS (SELECT x.* EXCLUDE (r), x.r - e.b AS r FROM {prefix}r{j - 1} x "
                         f"JOIN {prefix}e{j} e ON x.lam = e.lam AND x.{key} = e.k)")
    return ",\n".join(parts)


def _score_sql(keys: Sequence[str], prefix: str, rows: str, lam_table: str, fallback: str,
               offset: str = "0") -> str:
    """Predictions of ``rows`` under chain ``prefix``: columns row_key, lam, PTS_spread, pred, unseen."""
    joins = " ".join(f"LEFT JOIN {prefix}e{j} e{j} ON e{j}.lam = lam.lam AND e{j}.k = t.{k}"
                     for j, k in enumerate(keys, start=1))
    total = " + ".join(["m.mu"] + [f"e{j}.b" for j in range(1, len(keys) + 1)])
    unseen = " OR ".join(f"e{j}.b IS NULL" for j in range(1, len(keys) + 1)) or "false"
    pred = {"mean": f"CASE WHEN {unseen} THEN m.mu ELSE {total} + {offset} END",
            "null": f"CASE WHEN {unseen} THEN NULL ELSE {total} + {offset} END"}[fallback]
    return (f"SELECT t.row_key, lam.lam, t.PTS_spread, {pred} AS pred, ({unseen}) AS unseen "
            f"FROM {rows} t CROSS JOIN m CROSS JOIN {lam_table} lam {joins}")


def _rmse_sql(pred: str = "pred", truth: str = "PTS_spread") -> str:
    return (f"CASE WHEN count(*) > 0 AND count(*) FILTER (WHERE {pred} IS NULL OR isnan({pred})) = 0 "
            f"THEN sqrt(avg(power(CAST({truth} AS DOUBLE) - {pred}, 2))) END")


def _base_ctes() -> str:
    from effectlab.plans.working_set import WORKING_SET_CTES as ws_ctes
    return ws_ctes + """,
tr AS (SELECT * FROM working_set WHERE split = 'train'),
te AS (SELECT * FROM working_set WHERE split = 'test'),
va AS (SELECT * FROM working_set WHERE split = 'validation'),
m AS (SELECT avg(CAST(PTS_spread AS DOUBLE)) AS mu, count(*) AS n FROM tr),
zero AS (SELECT CAST(0 AS DOUBLE) AS lam),
grid AS (SELECT CAST(i AS DOUBLE) / 10 AS lam FROM range(31) t(i))"""


BASE_CTES = _base_ctes()
PLAIN_CHAIN = _chain_sql(STAGE_KEYS, "zero", "p")


EFFECTS_FIT_SQL = "WITH " + BASE_CTES + ",\n" + PLAIN_CHAIN + """
SELECT 0 AS stage, CAST(NULL AS VARCHAR) AS key_name, CAST(NULL AS DOUBLE) AS key_value, mu AS effect, n FROM m
""" + "".join(f"UNION ALL SELECT {j}, '{k}', CAST(k AS DOUBLE), b, n FROM pe{j}\n"
              for j, k in enumerate(STAGE_KEYS, start=1))

MEAN_BASELINE_SQL = "WITH " + BASE_CTES + """
SELECT any_value(m.mu) AS mu, """ + _rmse_sql("m.mu") + """ AS rmse, count(*) AS n FROM te CROSS JOIN m"""

GROUP_EFFECT_SQL = "WITH " + BASE_CTES + ",\n" + _chain_sql(STAGE_KEYS[:1], "zero", "g") + """
SELECT k AS HOME_TEAM_WINS, b AS effect, n FROM ge1"""

SHRUNK_EFFECT_SQL = ("WITH " + BASE_CTES + ",\nthree AS (SELECT CAST(3 AS DOUBLE) AS lam),\n"
                     + _chain_sql(STAGE_KEYS[:2], "three", "s") + """
SELECT k AS FG_PCT_spread, b AS effect, n FROM se2""")

EFFECTS_PREDICT_SQL = ("WITH " + BASE_CTES + ",\n" + PLAIN_CHAIN + ",\nsc AS ("
                       + _score_sql(STAGE_KEYS, "p", "te", "zero", "mean") + """)
SELECT row_key, PTS_spread, pred AS prediction, unseen FROM sc""")

RMSE_SQL = ("WITH " + BASE_CTES + ",\n" + PLAIN_CHAIN + ",\nsc AS ("
            + _score_sql(STAGE_KEYS, "p", "te", "zero", "mean") + """)
SELECT """ + _rmse_sql() + """ AS rmse, count(*) AS n FROM sc""")

EFFECT_LOOKUP_SQL = "WITH " + BASE_CTES + ",\n" + PLAIN_CHAIN + """
SELECT t.row_key, """ + ", ".join(f"e{j}.b AS b{j}" for j in range(1, 7)) + """
FROM te t """ + " ".join(f"LEFT JOIN pe{j} e{j} ON e{j}.k = t.{k}" for j, k in enumerate(STAGE_KEYS, start=1))

FILL_MEAN_SQL = ("WITH " + BASE_CTES + ",\n" + PLAIN_CHAIN + ",\nsc AS ("
                 + _score_sql(STAGE_KEYS[:2], "p", "te", "zero", "null") + """)
SELECT row_key, PTS_spread, CASE WHEN pred IS NULL OR isnan(pred) THEN (SELECT mu FROM m) ELSE pred END AS prediction
FROM sc""")

FILL_ZERO_SQL = "WITH " + BASE_CTES + ",\n" + PLAIN_CHAIN + """
SELECT t.row_key, t.PTS_spread, m.mu + """ + " + ".join(f"coalesce(e{j}.b, 0)" for j in range(1, 7)) + """ AS prediction
FROM te t CROSS JOIN m """ + " ".join(f"LEFT JOIN pe{j} e{j} ON e{j}.k = t.{k}" for j, k in enumerate(STAGE_KEYS, start=1))


def _ladder_sql(train: str, test: str) -> str:
    chain = _chain_sql(STAGE_KEYS, "zero", "p", source=train)
    scored = []
    for j in range(7):
        scored.append(f"l{j} AS (" + _score_sql(STAGE_KEYS[:j], "p", test, "zero", "mean") + ")")
    body = ",\n".join(scored)
    selects = " UNION ALL ".join(
        f"SELECT {j} AS stages, {_rmse_sql()} AS rmse, count(*) AS n, count(*) FILTER (WHERE unseen) AS n_unseen FROM l{j}"
        for j in range(7))
    return chain + ",\n" + body + "\n" + selects


EFFECTS_LADDER_SQL = "WITH " + BASE_CTES + ",\n" + _ladder_sql("tr", "te")

ROUNDED_KEY_EFFECTS_SQL = ("WITH " + BASE_CTES + """,
trr AS (SELECT * REPLACE (round(FG_PCT_spread, 3) AS FG_PCT_spread, round(FG3_PCT_spread, 3) AS FG3_PCT_spread,
                          round(FT_PCT_spread, 3) AS FT_PCT_spread) FROM tr),
ter AS (SELECT * REPLACE (round(FG_PCT_spread, 3) AS FG_PCT_spread, round(FG3_PCT_spread, 3) AS FG3_PCT_spread,
                          round(FT_PCT_spread, 3) AS FT_PCT_spread) FROM te),
""" + _ladder_sql("trr", "ter"))

UNSEEN_KEY_COUNTS_SQL = "WITH " + BASE_CTES + "\n" + " UNION ALL ".join(
    [f"SELECT '{k}' AS key_name, count(*) FILTER (WHERE {k} NOT IN (SELECT {k} FROM tr)) AS unseen_rows, "
     f"count(*) AS test_rows FROM te" for k in STAGE_KEYS]
    + ["SELECT 'PTS', count(*) FILTER (WHERE PTS NOT IN (SELECT PTS FROM tr WHERE PTS >= 40 AND HOME_TEAM_WINS = 1)), "
       "count(*) FROM te WHERE PTS >= 40 AND HOME_TEAM_WINS = 1"])

_SEVEN = STAGE_KEYS + (COHORT_KEY,)
COHORT_EFFECT_SQL = ("WITH " + BASE_CTES + ",\n" + _chain_sql(_SEVEN, "zero", "c", cohort_last=True, cohort_subtract=5)
                     + ",\nsc AS (" + _score_sql(_SEVEN, "c", "(SELECT * FROM te WHERE PTS >= 40 AND HOME_TEAM_WINS = 1)",
                                                 "zero", "null") + """)
SELECT """ + _rmse_sql() + """ AS rmse, count(*) AS n, count(*) FILTER (WHERE pred IS NULL) AS n_unseen FROM sc""")

REGULARIZED_FIT_SQL = ("WITH " + BASE_CTES + ",\none AS (SELECT CAST(1 AS DOUBLE) AS lam),\n"
                       + _chain_sql(_SEVEN, "one", "q", cohort_last=True) + """
SELECT 0 AS stage, CAST(NULL AS VARCHAR) AS key_name, CAST(NULL AS DOUBLE) AS key_value, mu AS effect, n FROM m
""" + "".join(f"UNION ALL SELECT {j}, '{k}', CAST(k AS DOUBLE), b, n FROM qe{j}\n" for j, k in enumerate(_SEVEN, start=1)))

_SWEEP_CTES = (BASE_CTES + ",\n" + _chain_sql(_SEVEN, "grid", "w", cohort_last=True)
               + ",\nsc AS (" + _score_sql(_SEVEN, "w", "(SELECT * FROM te WHERE PTS >= 40 AND HOME_TEAM_WINS = 1)",
                                           "grid", "null") + """),
curve AS (SELECT g.lam AS "lambda", (SELECT """ + _rmse_sql() + """ FROM sc WHERE sc.lam = g.lam) AS rmse,
                 (SELECT count(*) FROM te WHERE PTS >= 40 AND HOME_TEAM_WINS = 1) AS n FROM grid g),
best AS (SELECT "lambda", rmse FROM curve WHERE rmse IS NOT NULL ORDER BY rmse, "lambda" LIMIT 1)""")

PENALTY_SWEEP_SQL = "WITH " + _SWEEP_CTES + '\nSELECT "lambda", rmse, n FROM curve'
BEST_PENALTY_SQL = "WITH " + _SWEEP_CTES + '\nSELECT "lambda", rmse FROM best'

_VALIDATION = (",\n" + PLAIN_CHAIN + ",\nvs AS (" + _score_sql(STAGE_KEYS, "p", "va", "zero", "mean",
                                                                 offset='(SELECT "lambda" FROM best)') + ")")
FINAL_VALIDATION_SQL = ("WITH " + _SWEEP_CTES + _VALIDATION + """
SELECT (SELECT "lambda" FROM best) AS "lambda", """ + _rmse_sql() + """ AS rmse, count(*) AS n FROM vs
HAVING EXISTS (SELECT 1 FROM best)""")

FINAL_VALIDATION_REFIT_SQL = ("WITH " + _SWEEP_CTES + ',\nchosen AS (SELECT "lambda" AS lam FROM best),\n'
                              + _chain_sql(STAGE_KEYS, "chosen", "f")
                              + ",\nfs AS (" + _score_sql(STAGE_KEYS, "f", "va", "chosen", "mean") + """)
SELECT (SELECT "lambda" FROM best) AS "lambda", """ + _rmse_sql() + """ AS rmse, count(*) AS n FROM fs
HAVING EXISTS (SELECT 1 FROM best)""")

TUNE_AND_VALIDATE_SQL = ("WITH " + _SWEEP_CTES + _VALIDATION + """
SELECT 'sweep' AS kind, "lambda", rmse, n FROM curve
UNION ALL SELECT 'best', "lambda", rmse, (SELECT count(*) FROM te WHERE PTS >= 40 AND HOME_TEAM_WINS = 1) FROM best
UNION ALL SELECT 'validation', (SELECT "lambda" FROM best), """ + _rmse_sql() + """, count(*) FROM vs
  HAVING EXISTS (SELECT 1 FROM best)""")
