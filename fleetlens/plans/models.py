"""Learned models over the trace with Spark ML: eviction risk, job outcome and usage profiles.

Features are built with DataFrame aggregations; training and scoring are Spark ML estimators,
which fit from distributed partial statistics. Held-out rows are chosen by a rule on the job id,
so a task or job is never split between training and test, and the split is the same every run.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import hour_of
from fleetlens.plans.machines import machine_current_capacity
from fleetlens.plans.workload import task_last_class_eviction
from fleetlens.schemas import EVICT, FAIL, FINISH, KILL, SCHEDULE, SUBMIT, TASK
from fleetlens.session import ensure_checkpoint_dir

TEST_EVERY = 5


def is_held_out(job_id) -> F.Column:
    """Jobs whose id is divisible by 5 form the test set."""
    return F.pmod(F.col(job_id) if isinstance(job_id, str) else job_id, F.lit(TEST_EVERY)) == 0


# ---------------------------------------------------------------------------------------------
# Eviction risk

EVICTION_FEATURES = ["scheduling_class", "priority", "cpu_request", "memory_request", "disk_request", "cpus", "memory"]


def eviction_features(task_events: DataFrame, machine_events: DataFrame) -> DataFrame:
    """Per task with a SCHEDULE row: its first placement's attributes, machine size and label.

    Only the first SCHEDULE row (earliest time; ties by machine, class, priority, requests) and
    the current capacity of its machine are used, so nothing after placement leaks in.
    """
    first = (
        task_events.filter(F.col("event_type") == SCHEDULE)
        .groupBy(*TASK)
        .agg(
            F.min(
                F.struct(
                    "time", "machine_id", "scheduling_class", "priority", "cpu_request", "memory_request", "disk_request"
                )
            ).alias("_f")
        )
        .select(*TASK, "_f.*")
    )
    cap = machine_current_capacity(machine_events).select("machine_id", "cpus", "memory")
    label = task_last_class_eviction(task_events).select(*TASK, F.col("evicted").cast("double").alias("label"))
    return first.join(cap, "machine_id", "left").join(label, TASK).select(
        *TASK, *[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c) for c in EVICTION_FEATURES], "label"
    )


def eviction_risk_model(
    task_events: DataFrame, machine_events: DataFrame, seed: int = 7, num_trees: int = 30, max_depth: int = 6
) -> DataFrame:
    """Probability of eviction for each held-out task, from a random forest fit on the others.

    The feature table is checkpointed to the shared folder once, so the forest's passes over it
    do not recompute the aggregations behind it.
    """
    ensure_checkpoint_dir(task_events.sparkSession)
    data = eviction_features(task_events, machine_events).checkpoint()
    train = data.filter(~is_held_out("job_id"))
    test = data.filter(is_held_out("job_id"))
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=EVICTION_FEATURES, outputCol="features"),
            RandomForestClassifier(
                labelCol="label", featuresCol="features", numTrees=num_trees, maxDepth=max_depth, seed=seed
            ),
        ]
    ).fit(train)
    scored = model.transform(test)
    return scored.select(*TASK, vector_to_array("probability")[1].alias("p_evicted"))


# ---------------------------------------------------------------------------------------------
# Job outcome at first schedule

OUTCOMES = [FINISH, FAIL, KILL, EVICT]
OUTCOME_NAMES = {FINISH: "p_finish", FAIL: "p_fail", KILL: "p_kill", EVICT: "p_evict"}
JOB_FEATURES = [
    "scheduling_class",
    "missing_info",
    "n_tasks",
    "mean_cpu",
    "max_cpu",
    "mean_memory",
    "max_memory",
    "mean_priority",
    "user_jobs",
    "user_ended",
    "user_finish_share",
    "user_fail_share",
    "user_kill_share",
    "user_evict_share",
]


def user_outcome_history(job_events: DataFrame) -> DataFrame:
    """Per user and hour, how that user's jobs had ended before the hour began.

    Endings are counted per (user, hour of ending) first, and running sums run over each user's
    hours, so a user who owns most jobs still contributes at most one row per hour of the trace.
    """
    ends = (
        job_events.filter(F.col("event_type").isin(*OUTCOMES) & F.col("user_name").isNotNull())
        .groupBy("job_id", "user_name")
        .agg(F.max(F.struct("time", "event_type")).alias("_e"))
        .select("user_name", hour_of(F.col("_e.time")).alias("hour"), F.col("_e.event_type").alias("outcome"))
    )
    per_hour = ends.groupBy("user_name", "hour").agg(
        F.count(F.lit(1)).alias("_n"), *[F.count(F.when(F.col("outcome") == o, 1)).alias(f"_{o}") for o in OUTCOMES]
    )
    w = Window.partitionBy("user_name").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    running = per_hour.select(
        "user_name",
        (F.col("hour") + 1).alias("hour"),
        F.sum("_n").over(w).alias("user_ended"),
        *[F.sum(f"_{o}").over(w).alias(f"_c{o}") for o in OUTCOMES],
    )
    names = {FINISH: "user_finish_share", FAIL: "user_fail_share", KILL: "user_kill_share", EVICT: "user_evict_share"}
    return running.select(
        "user_name", "hour", "user_ended", *[(F.col(f"_c{o}") / F.col("user_ended")).alias(names[o]) for o in OUTCOMES]
    )


def job_outcome_features(job_events: DataFrame, task_events: DataFrame) -> DataFrame:
    """Per job that was scheduled and ended: what was known at its first SCHEDULE, and the ending.

    The ending is the job's last FINISH, FAIL, KILL or EVICT event. Features come only from rows
    at or before the first schedule: the job's class and missing-info flag then, its tasks
    submitted by then (count, mean and peak requests, mean priority), how many jobs its user had
    scheduled in earlier hours, and how the user's jobs that ended in earlier hours had ended.
    """
    first_sched = job_events.filter(F.col("event_type") == SCHEDULE).groupBy("job_id").agg(
        F.min(F.struct("time", "scheduling_class", "missing_info", "user_name")).alias("_s")
    ).select("job_id", F.col("_s.time").alias("t0"), "_s.scheduling_class", "_s.missing_info", "_s.user_name")
    ending = (
        job_events.filter(F.col("event_type").isin(*OUTCOMES))
        .groupBy("job_id")
        .agg(F.max(F.struct("time", "event_type")).alias("_e"))
        .select("job_id", F.col("_e.event_type").alias("outcome"))
    )
    tasks = (
        task_events.filter(F.col("event_type") == SUBMIT)
        .join(first_sched.select("job_id", "t0"), "job_id")
        .filter(F.col("time") <= F.col("t0"))
        .groupBy("job_id")
        .agg(
            F.countDistinct("task_index").alias("n_tasks"),
            F.avg("cpu_request").alias("mean_cpu"),
            F.max("cpu_request").alias("max_cpu"),
            F.avg("memory_request").alias("mean_memory"),
            F.max("memory_request").alias("max_memory"),
            F.avg("priority").alias("mean_priority"),
        )
    )
    scheduled = first_sched.groupBy("user_name", hour_of("t0").alias("_h")).agg(F.count(F.lit(1)).alias("_k"))
    ws = Window.partitionBy("user_name").orderBy("_h").rowsBetween(Window.unboundedPreceding, -1)
    earlier_jobs = scheduled.select("user_name", "_h", F.coalesce(F.sum("_k").over(ws), F.lit(0)).alias("user_jobs"))
    history = user_outcome_history(job_events)
    # The newest history row at or before each hour in which the user scheduled a job.
    shares = F.struct(*[c for c in history.columns if c not in ("user_name", "hour")])
    hours = scheduled.select("user_name", "_h").unionByName(
        history.select("user_name", F.col("hour").alias("_h"), shares.alias("_u")), allowMissingColumns=True
    )
    upto = Window.partitionBy("user_name").orderBy("_h").rowsBetween(Window.unboundedPreceding, 0)
    hist = hours.groupBy("user_name", "_h").agg(F.first("_u", ignorenulls=True).alias("_u"))
    hist = hist.withColumn("_u", F.last("_u", ignorenulls=True).over(upto)).select("user_name", "_h", "_u.*")
    jobs = (
        first_sched.join(ending, "job_id")
        .withColumn("_h", hour_of("t0"))
        .join(earlier_jobs, ["user_name", "_h"], "left")
        .join(hist, ["user_name", "_h"], "left")
    )
    data = jobs.join(tasks, "job_id", "left")
    label = F.coalesce(*[F.when(F.col("outcome") == o, F.lit(float(i))) for i, o in enumerate(OUTCOMES)])
    return data.select(
        "job_id",
        *[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c) for c in JOB_FEATURES],
        label.alias("label"),
        "outcome",
    )


def job_outcome_forecast(job_events: DataFrame, task_events: DataFrame, seed: int = 11) -> DataFrame:
    """For each held-out job: the predicted ending and the probability of each ending."""
    ensure_checkpoint_dir(job_events.sparkSession)
    data = job_outcome_features(job_events, task_events).checkpoint()
    train = data.filter(~is_held_out("job_id"))
    test = data.filter(is_held_out("job_id"))
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=JOB_FEATURES, outputCol="features"),
            RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=30, maxDepth=6, seed=seed),
        ]
    ).fit(train)
    scored = model.transform(test).withColumn("_p", vector_to_array("probability"))
    # The forest only knows the classes present in training; absent ones get probability 0.
    probs = [
        F.coalesce(F.try_element_at(F.col("_p"), F.lit(i + 1)), F.lit(0.0)).alias(OUTCOME_NAMES[o])
        for i, o in enumerate(OUTCOMES)
    ]
    predicted = F.element_at(F.array(*[F.lit(o) for o in OUTCOMES]), F.col("prediction").cast("int") + 1)
    return scored.select("job_id", predicted.alias("predicted_event"), *probs, F.col("outcome").alias("actual_event"))


# ---------------------------------------------------------------------------------------------
# Usage profiles

PROFILE_FEATURES = ["mean_cpu", "mean_memory", "mean_disk", "peak_cpu", "peak_memory"]


def usage_profiles(task_usage: DataFrame) -> DataFrame:
    """Per task: sample count and mean CPU, memory, disk and peak CPU and memory usage."""
    return task_usage.groupBy(*TASK).agg(
        F.count(F.lit(1)).cast("long").alias("n_samples"),
        F.avg("cpu_rate").alias("mean_cpu"),
        F.avg("memory_usage").alias("mean_memory"),
        F.avg("disk_usage").alias("mean_disk"),
        F.avg("max_cpu_rate").alias("peak_cpu"),
        F.avg("max_memory_usage").alias("peak_memory"),
    )


def usage_profile_clusters(task_usage: DataFrame, k: int = 6, seed: int = 3) -> DataFrame:
    """Each task's workload shape: k-means cluster of its standardised usage profile.

    Tasks without any usage figure are left out; a missing figure counts as 0.
    """
    profiles = usage_profiles(task_usage)
    present = None
    for c in PROFILE_FEATURES:
        present = F.col(c).isNotNull() if present is None else present | F.col(c).isNotNull()
    ensure_checkpoint_dir(task_usage.sparkSession)
    profiles = profiles.filter(present).fillna(0.0, subset=PROFILE_FEATURES).checkpoint()
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=PROFILE_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=int(k), seed=seed, featuresCol="features", predictionCol="cluster"),
        ]
    ).fit(profiles)
    return model.transform(profiles).select(*TASK, F.col("cluster").cast("int"), "n_samples", *PROFILE_FEATURES)
