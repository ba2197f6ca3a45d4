"""Tool recommendations based on which tools employees actually use together.

Each adoption is a training example: predict that tool from the employee's other tools. A naive
Bayes model is fitted from counts and stored as two tables: one row per tool in the price list,
and one row per co-occurring tool pair. Matrix factorization would cause skew by sending all
adoptions of a popular tool to one task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatlens.functions.nulls import present, total
from seatlens.operators.skew import uniform_salted_join
from seatlens.operators.totals import union_by_name
from seatlens.sources.scratch import materialize

# Round floating-point sums, since their last digits vary between runs.
DECIMAL_PLACES = 9

# Only hold out a tool if the employee has at least two others to predict from.
MIN_ADOPTIONS_FOR_HOLDOUT = 3


def build_adoption_sequences(history: DataFrame, prices: DataFrame) -> DataFrame:
    """Collect each employee's `tools` in order of first use.

    Only tools in the price list are included, which bounds the array size.
    """
    adoptions = (
        history.filter(present("emp_id", "billing_month") & (F.col("login_count") > 0))
        .groupBy("emp_id", "tool_name")
        .agg(F.min("billing_month").alias("adopted"))
        .join(prices, "tool_name", "left_semi")
    )
    sorted_adoptions = F.sort_array(F.collect_list(F.struct("adopted", "tool_name")))
    return adoptions.groupBy("emp_id").agg(sorted_adoptions["tool_name"].alias("tools"))


def recommend(
    employee_tools: DataFrame, prices: DataFrame, top_k: int = 5
) -> DataFrame:
    """Recommend the `top_k` most likely new tools for each `emp_id`, given their `tools`.

    Candidates are all tools that co-occur with one of the employee's, plus enough popular tools
    to fill the result. `score` is the probability normalized over the candidates. Each distinct
    basket of tools is scored only once.
    """
    with_baskets = employee_tools.withColumn("basket", F.sort_array("tools"))
    baskets = materialize(
        with_baskets.groupBy("basket").agg(F.count("*").alias("people"))
    )
    examples = baskets.withColumn("tool_name", F.explode("basket"))
    tool_weights = materialize(_compute_tool_weights(examples, prices))
    basket_size = F.size("basket")

    cooccurring = examples.withColumnRenamed("tool_name", "given").join(
        _compute_pair_weights(examples), "given"
    )
    popular = baskets.withColumn(
        "popularity", F.explode(F.sequence(F.lit(1), basket_size + top_k))
    )
    log_prob = F.round(
        F.col("prior") + basket_size * F.col("unseen") + F.col("lift"), DECIMAL_PLACES
    )
    basket_window = Window.partitionBy("basket")
    recommendations = (
        union_by_name([cooccurring, popular.join(tool_weights, "popularity")])
        .filter(~F.array_contains("basket", F.col("tool_name")))
        .groupBy("basket", "tool_name")
        .agg(total("lift").alias("lift"))
        .join(tool_weights, "tool_name")
        .withColumn("chance", F.exp(log_prob - F.max(log_prob).over(basket_window)))
        .withColumns(
            {
                "rank_no": F.row_number().over(
                    basket_window.orderBy(log_prob.desc(), "tool_name")
                ),
                "score": F.round(
                    F.col("chance") / F.sum("chance").over(basket_window),
                    DECIMAL_PLACES,
                ),
            }
        )
        .filter(F.col("rank_no") <= top_k)
    )
    output_cols = ["rank_no", "tool_name", "score"]
    joined = uniform_salted_join(
        with_baskets,
        recommendations.select("basket", *output_cols),
        ["basket"],
        by="emp_id",
    )
    return joined.select(*employee_tools.columns, *output_cols)


def backtest(history: DataFrame, prices: DataFrame, top_k: int = 5) -> DataFrame:
    """Recommend tools with each employee's last adoption held out as `held_out_tool`."""
    holdout_size = (F.size("tools") >= MIN_ADOPTIONS_FOR_HOLDOUT).cast("int")
    employee_tools = materialize(
        build_adoption_sequences(history, prices).select(
            "emp_id",
            F.slice("tools", 1, F.size("tools") - holdout_size).alias("tools"),
            F.when(holdout_size == 1, F.element_at("tools", -1)).alias("held_out_tool"),
        )
    )
    recommendations = recommend(employee_tools, prices, top_k)
    return recommendations.select(
        "emp_id", "rank_no", "tool_name", "score", "held_out_tool"
    )


def _compute_tool_weights(examples: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute each tool's log `prior`, `unseen` pair log probability and `popularity` rank."""
    counts = (
        union_by_name([examples, prices.select("tool_name")])
        .groupBy("tool_name")
        .agg(
            total("people").alias("users"),
            total(F.col("people") * (F.size("basket") - 1)).alias("companions"),
        )
    )
    return counts.select(
        "tool_name",
        F.log1p("users").alias("prior"),
        (-F.log(F.col("companions") + F.count("*").over(Window.partitionBy()))).alias(
            "unseen"
        ),
        F.row_number()
        .over(Window.orderBy(F.desc("users"), "tool_name"))
        .alias("popularity"),
    )


def _compute_pair_weights(examples: DataFrame) -> DataFrame:
    """Compute the log `lift` of each (`given`, `tool_name`) pair relative to an unseen pair."""
    return materialize(
        examples.withColumn(
            "given", F.explode(F.array_remove("basket", F.col("tool_name")))
        )
        .groupBy("given", "tool_name")
        .agg(F.log1p(F.sum("people")).alias("lift"))
    )
