"""Organisation jobs over ``staff`` (``manager_id`` points at the manager's ``emp_id``).

Trees start at employees with no manager. Employees whose chain of managers
hits an id that is no employee, or runs in a loop, belong to no tree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.operators.graphs import common_ancestor, hierarchy_paths
from larkspur.operators.ordering import positions
from larkspur.operators.relational import nth_highest
from larkspur.sources.tables import read_table

AGE_REFERENCE = "2024-01-01"


def staff_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every employee reachable from a root: root_id, depth and chain, beside salary."""
    staff = read_table(spark, base_dir, "staff").select("emp_id", "manager_id", "salary")
    return hierarchy_paths(staff, "emp_id", "manager_id", carry=("salary",))


STAFF_TREE_SQL = """
WITH RECURSIVE t(emp_id, root_id, depth, chain) AS (
  SELECT emp_id, emp_id, 0, [emp_id] FROM staff WHERE manager_id IS NULL
  UNION ALL
  SELECT s.emp_id, t.root_id, t.depth + 1, list_append(t.chain, s.emp_id)
  FROM staff s JOIN t ON s.manager_id = t.emp_id
)
"""


def staff_hierarchy_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Depth, direct manager's name and top-down chain of ids for every reached employee."""
    paths = staff_paths(spark, base_dir)
    staff = read_table(spark, base_dir, "staff").select("emp_id", "manager_id")
    names = read_table(spark, base_dir, "staff").select(F.col("emp_id").alias("manager_id"), F.col("emp_name").alias("manager_name"))
    return (
        paths.join(staff, "emp_id")
        .join(names, "manager_id", "left")
        .select("emp_id", "root_id", F.col("depth").cast("int"), "manager_name", "chain")
    )


STAFF_HIERARCHY_PATHS_SQL = STAFF_TREE_SQL + """
SELECT t.emp_id, t.root_id, CAST(t.depth AS INTEGER) AS depth, m.emp_name AS manager_name, t.chain
FROM t JOIN staff s ON s.emp_id = t.emp_id LEFT JOIN staff m ON m.emp_id = s.manager_id
"""


def staff_subtree_payroll(spark: SparkSession, base_dir: str) -> DataFrame:
    """Head count and total salary of everyone below each manager, at any depth.

    Each reached employee is listed under every ancestor on its chain (ids, not
    text prefixes), then grouped by ancestor.
    """
    paths = staff_paths(spark, base_dir)
    below = paths.select(
        F.explode(F.slice("chain", 1, F.size("chain") - 1)).alias("emp_id"), "salary"
    )
    return below.groupBy("emp_id").agg(
        F.count(F.lit(1)).alias("head_count"), F.coalesce(F.sum("salary"), F.lit(0)).cast("long").alias("total_salary")
    )


STAFF_SUBTREE_PAYROLL_SQL = STAFF_TREE_SQL + """
, below AS (SELECT unnest(t.chain[1:len(t.chain) - 1]) AS emp_id, s.salary FROM t JOIN staff s ON s.emp_id = t.emp_id)
SELECT emp_id, count(*) AS head_count, CAST(coalesce(sum(salary), 0) AS BIGINT) AS total_salary
FROM below GROUP BY emp_id
"""


def completed_years(birth: F.Column, on: str) -> F.Column:
    """Whole years completed between ``birth`` and the date ``on``."""
    ref = F.lit(on).cast("date")
    before_birthday = (F.month(birth) > F.month(ref)) | ((F.month(birth) == F.month(ref)) & (F.dayofmonth(birth) > F.dayofmonth(ref)))
    return F.year(ref) - F.year(birth) - before_birthday.cast("int")


def manager_direct_reports(spark: SparkSession, base_dir: str, as_of: str = AGE_REFERENCE) -> DataFrame:
    """Direct reports and their rounded mean age for each existing manager."""
    staff = read_table(spark, base_dir, "staff")
    reports = staff.filter(F.col("manager_id").isNotNull()).groupBy("manager_id").agg(
        F.count(F.lit(1)).alias("reports"), F.avg(completed_years(F.col("birth_date"), as_of)).alias("mean")
    )
    managers = staff.select(F.col("emp_id").alias("manager_id"), F.col("emp_name").alias("manager_name"))
    return reports.join(managers, "manager_id").select(
        "manager_id", "manager_name", "reports", F.round("mean", 0).cast("int").alias("mean_age")
    )


MANAGER_DIRECT_REPORTS_SQL = """
SELECT m.emp_id AS manager_id, m.emp_name AS manager_name, count(*) AS reports,
       CAST(round(avg(year(DATE '2024-01-01') - year(s.birth_date)
            - CASE WHEN strftime(s.birth_date, '%m%d') > '0101' THEN 1 ELSE 0 END)) AS INTEGER) AS mean_age
FROM staff s JOIN staff m ON m.emp_id = s.manager_id
GROUP BY 1, 2
"""


def staff_level_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employees and mean salary per tree and depth, flagging each tree's deepest level."""
    paths = staff_paths(spark, base_dir)
    levels = paths.groupBy("root_id", "depth").agg(F.count(F.lit(1)).alias("employees"), F.avg("salary").alias("avg_salary"))
    deepest = F.max("depth").over(Window.partitionBy("root_id"))
    return levels.select(
        "root_id", F.col("depth").cast("int"), "employees", "avg_salary", (F.col("depth") == deepest).alias("is_deepest")
    )


STAFF_LEVEL_SUMMARY_SQL = STAFF_TREE_SQL + """
, l AS (SELECT t.root_id, CAST(t.depth AS INTEGER) AS depth, count(*) AS employees, avg(s.salary) AS avg_salary
        FROM t JOIN staff s ON s.emp_id = t.emp_id GROUP BY 1, 2)
SELECT *, depth = max(depth) OVER (PARTITION BY root_id) AS is_deepest FROM l
"""


def staff_path_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum and maximum salary along the chain from the root to each employee, with a leaf flag."""
    paths = staff_paths(spark, base_dir)
    salaries = read_table(spark, base_dir, "staff").select(F.col("emp_id").alias("anc"), F.col("salary").alias("anc_salary"))
    on_path = paths.select("emp_id", F.explode("chain").alias("anc")).join(salaries, "anc")
    totals = on_path.groupBy("emp_id").agg(
        F.sum("anc_salary").cast("long").alias("path_salary"), F.max("anc_salary").alias("max_salary")
    )
    managers = read_table(spark, base_dir, "staff").filter(F.col("manager_id").isNotNull()).select(
        F.col("manager_id").alias("emp_id")
    ).distinct().withColumn("has_reports", F.lit(True))
    return totals.join(managers, "emp_id", "left").select(
        "emp_id", "path_salary", "max_salary", F.col("has_reports").isNull().alias("is_leaf")
    )


STAFF_PATH_TOTALS_SQL = STAFF_TREE_SQL + """
, p AS (SELECT t.emp_id, unnest(t.chain) AS anc FROM t)
SELECT p.emp_id, CAST(sum(s.salary) AS BIGINT) AS path_salary, max(s.salary) AS max_salary,
       NOT EXISTS (SELECT 1 FROM staff c WHERE c.manager_id = p.emp_id) AS is_leaf
FROM p JOIN staff s ON s.emp_id = p.anc GROUP BY p.emp_id
"""


def lowest_common_manager(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every two people hired one after the other in a department, the lowest manager they share."""
    staff = read_table(spark, base_dir, "staff").select("emp_id", "manager_id", "dept", "hire_date")
    hired = positions(staff.filter("dept is not null"), ["dept"], F.year("hire_date"), [F.col("hire_date"), F.col("emp_id")])
    following = hired.select("dept", (F.col("position") - 1).alias("position"), F.col("emp_id").alias("second_id"))
    pairs = hired.select("dept", "position", F.col("emp_id").alias("first_id")).join(following, ["dept", "position"])
    found = common_ancestor(staff, "emp_id", "manager_id", pairs, "first_id", "second_id")
    return found.withColumnRenamed("ancestor", "common_manager")


LOWEST_COMMON_MANAGER_SQL = STAFF_TREE_SQL + """
, pairs AS (
  SELECT emp_id AS first_id, lead(emp_id) OVER (PARTITION BY dept ORDER BY hire_date, emp_id) AS second_id FROM staff WHERE dept IS NOT NULL
)
SELECT first_id, second_id, list_filter(list_reverse(a.chain), lambda x: list_contains(b.chain, x))[1] AS common_manager
FROM pairs LEFT JOIN t a ON a.emp_id = first_id LEFT JOIN t b ON b.emp_id = second_id WHERE second_id IS NOT NULL
"""


def nth_highest_salary(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    """The n-th highest distinct salary of the company and of each department, NULL where there are fewer."""
    staff = read_table(spark, base_dir, "staff").select("dept", "salary")
    company = nth_highest(staff, [], "salary", n).select(F.lit("company").alias("scope"), F.lit(None).cast("string").alias("dept"), "salary")
    depts = staff.select("dept").filter("dept is not null").distinct()
    return company.unionByName(
        depts.join(nth_highest(staff, ["dept"], "salary", n), "dept", "left").select(F.lit("department").alias("scope"), "dept", "salary")
    )


NTH_HIGHEST_SALARY_SQL = """
SELECT 'company' AS scope, NULL AS dept, list_reverse_sort(list(DISTINCT salary) FILTER (WHERE salary IS NOT NULL))[2] AS salary FROM staff
UNION ALL
SELECT 'department', dept, list_reverse_sort(list(DISTINCT salary) FILTER (WHERE salary IS NOT NULL))[2] FROM staff WHERE dept IS NOT NULL GROUP BY dept
"""
