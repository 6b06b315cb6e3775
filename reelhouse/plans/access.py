"""Access audit over declared grants: effective roles and privileges, call audits.

Nothing is enforced; the jobs report what the declared grants allow and how
the logged calls compare. Names compare after trimming and lower-casing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import norm_name
from reelhouse.operators.graph import reachability

TABLE_PRIVILEGES = ("SELECT", "INSERT", "UPDATE", "DELETE", "TRUNCATE", "REFERENCES", "TRIGGER")
ROUTINE_TYPES = ("function", "procedure")


def normalized_grants(grants: DataFrame) -> DataFrame:
    """Grants with names trimmed and lower-cased, privilege upper-cased; repeats removed."""
    return grants.select(
        norm_name(F.col("grantee")).alias("grantee"),
        F.upper(F.trim("privilege")).alias("privilege"),
        F.lower(F.trim("object_type")).alias("object_type"),
        F.lower(F.trim("object_schema")).alias("object_schema"),
        norm_name(F.col("object_name")).alias("object_name"),
        norm_name(F.col("grantor")).alias("grantor"),
        "with_grant_option",
    ).distinct()


def memberships(grants: DataFrame) -> DataFrame:
    """(member, role) edges: grantee is a member of role object_name."""
    g = normalized_grants(grants)
    return g.where((F.col("privilege") == "MEMBER") & (F.col("object_type") == "role")).select(
        F.col("grantee").alias("member"), F.col("object_name").alias("role")).distinct()


def role_names(grants: DataFrame) -> DataFrame:
    """Every name that appears as the role of a membership."""
    g = normalized_grants(grants)
    return g.where(F.col("privilege") == "MEMBER").select(F.col("object_name").alias("name")).distinct()


def _reach(grants: DataFrame) -> DataFrame:
    return reachability(memberships(grants), "member", "role")


def effective_roles(grants: DataFrame) -> DataFrame:
    """(principal, role): every role reached through one or more memberships, self-pairs omitted."""
    r = _reach(grants)
    return r.where(F.col("member") != F.col("role")).select(F.col("member").alias("principal"), "role")


def role_membership_cycles(grants: DataFrame) -> DataFrame:
    """Names that are members of themselves through a chain, with the shortest chain's length."""
    r = _reach(grants)
    return r.where(F.col("member") == F.col("role")).select(
        F.col("member").alias("role"), F.col("hops").cast("int").alias("cycle_length"))


def _expanded_grants(grants: DataFrame) -> DataFrame:
    """Direct grants with '*' expanded over the catalog and ALL expanded to its privileges."""
    g = normalized_grants(grants)
    catalog = g.where(F.col("privilege") == "OWNER").select("object_type", "object_schema", "object_name").distinct()
    direct = g.where(~F.col("privilege").isin("OWNER", "MEMBER"))
    named = direct.where(F.col("object_name") != "*")
    starred = direct.where(F.col("object_name") == "*").drop("object_name").join(
        catalog, ["object_type", "object_schema"])
    both = named.unionByName(starred.select(*named.columns))
    all_privs = (
        F.when(F.col("object_type").isin(*ROUTINE_TYPES), F.array(F.lit("EXECUTE")))
        .when(F.col("object_type") == "table", F.array(*[F.lit(p) for p in TABLE_PRIVILEGES]))
        .otherwise(F.array(F.lit("ALL")))
    )
    privs = F.when(F.col("privilege") == "ALL", all_privs).otherwise(F.array("privilege"))
    return both.select(F.col("grantee"), F.explode(privs).alias("privilege"), "object_type", "object_name")


def effective_privileges(grants: DataFrame) -> DataFrame:
    """(principal, privilege, object_type, object_name) held directly or through any reached role."""
    direct = _expanded_grants(grants)
    holders = effective_roles(grants).unionByName(
        direct.select(F.col("grantee").alias("principal"), F.col("grantee").alias("role")))
    return holders.join(direct.withColumnRenamed("grantee", "role"), "role").select(
        "principal", "privilege", "object_type", "object_name").distinct()


def execute_rights(grants: DataFrame) -> DataFrame:
    """(principal, routine, object_type) pairs allowed to run a function or procedure."""
    p = effective_privileges(grants)
    return p.where((F.col("privilege") == "EXECUTE") & F.col("object_type").isin(*ROUTINE_TYPES)).select(
        "principal", F.col("object_name").alias("routine"), "object_type").distinct()


def audit_calls(calls: DataFrame, grants: DataFrame) -> DataFrame:
    """Every logged call flagged by whether its user held EXECUTE on the routine."""
    c = calls.select("call_id", "db_user", "routine", "called_at").distinct().select(
        "call_id", norm_name(F.col("db_user")).alias("db_user"), norm_name(F.col("routine")).alias("routine"),
        "called_at")
    allowed = execute_rights(grants).select(F.col("principal").alias("db_user"), "routine").distinct().withColumn(
        "allowed", F.lit(True))
    return c.join(allowed, ["db_user", "routine"], "left").select(
        "call_id", "db_user", "routine", "called_at", F.coalesce("allowed", F.lit(False)).alias("allowed"))


def unauthorized_calls_daily(calls: DataFrame, grants: DataFrame) -> DataFrame:
    """Per day and user, calls made without execute rights and how many routines they touched."""
    denied = audit_calls(calls, grants).where(~F.col("allowed"))
    return denied.groupBy(F.to_date("called_at").alias("date"), "db_user").agg(
        F.countDistinct("call_id").alias("n_calls"), F.countDistinct("routine").alias("routines"))


def unused_execute_rights(calls: DataFrame, grants: DataFrame) -> DataFrame:
    """Execute rights of logins that never called that routine: candidates for revocation."""
    roles = role_names(grants)
    rights = execute_rights(grants).join(roles.withColumnRenamed("name", "principal"), "principal", "left_anti")
    used = calls.select(norm_name(F.col("db_user")).alias("principal"),
                        norm_name(F.col("routine")).alias("routine")).distinct()
    return rights.join(used, ["principal", "routine"], "left_anti").select(
        F.col("principal").alias("login"), "routine", "object_type")


def stale_logins(grants: DataFrame, staff: DataFrame) -> DataFrame:
    """Logins holding grants that belong to no active staff member, and why."""
    g = normalized_grants(grants).where(F.col("privilege") != "OWNER")
    roles = role_names(grants)
    logins = g.groupBy(F.col("grantee").alias("login")).agg(F.count(F.lit(1)).alias("n_grants")).join(
        roles.withColumnRenamed("name", "login"), "login", "left_anti")
    people = staff.select(norm_name(F.col("username")).alias("login"), "active").groupBy("login").agg(
        F.max(F.when(F.col("active") == 1, True).otherwise(False)).alias("_active"))
    joined = logins.join(people, "login", "left")
    return joined.where(~F.coalesce("_active", F.lit(False))).select(
        "login",
        F.when(F.col("_active").isNull(), F.lit("no_staff")).otherwise(F.lit("inactive_staff")).alias("reason"),
        "n_grants")


# Reference SQL (DuckDB dialect) over the raw tables, for tests of the audit jobs.

NORMALIZED_GRANTS_SQL = """
g AS (SELECT DISTINCT lower(trim(grantee)) AS grantee, upper(trim(privilege)) AS privilege,
             lower(trim(object_type)) AS object_type, lower(trim(object_schema)) AS object_schema,
             lower(trim(object_name)) AS object_name FROM access_grants),
edge AS (SELECT DISTINCT grantee AS member, object_name AS role FROM g
         WHERE privilege = 'MEMBER' AND object_type = 'role'),
reach AS (SELECT * FROM (WITH RECURSIVE walk(member, role, hops) AS (
            SELECT member, role, 1 FROM edge
            UNION
            SELECT w.member, e.role, w.hops + 1 FROM walk w JOIN edge e ON w.role = e.member
            WHERE w.hops < 64)
          SELECT member, role, min(hops) AS hops FROM walk GROUP BY ALL))"""

EFFECTIVE_ROLES_SQL = f"""
WITH {NORMALIZED_GRANTS_SQL}
SELECT member AS principal, role FROM reach WHERE member <> role
"""

ROLE_MEMBERSHIP_CYCLES_SQL = f"""
WITH {NORMALIZED_GRANTS_SQL}
SELECT member AS role, CAST(hops AS INT) AS cycle_length FROM reach WHERE member = role
"""

_PRIVILEGES_SQL = f"""
{NORMALIZED_GRANTS_SQL},
catalog AS (SELECT DISTINCT object_type, object_schema, object_name FROM g WHERE privilege = 'OWNER'),
direct AS (SELECT * FROM g WHERE privilege NOT IN ('OWNER', 'MEMBER')),
placed AS (
  SELECT grantee, privilege, object_type, object_name FROM direct WHERE object_name <> '*'
  UNION ALL
  SELECT d.grantee, d.privilege, d.object_type, c.object_name FROM direct d
  JOIN catalog c ON d.object_name = '*' AND d.object_type = c.object_type AND d.object_schema = c.object_schema),
expanded AS (
  SELECT grantee, unnest(CASE WHEN privilege <> 'ALL' THEN [privilege]
                              WHEN object_type IN ('function', 'procedure') THEN ['EXECUTE']
                              WHEN object_type = 'table' THEN
                                ['SELECT', 'INSERT', 'UPDATE', 'DELETE', 'TRUNCATE', 'REFERENCES', 'TRIGGER']
                              ELSE ['ALL'] END) AS privilege, object_type, object_name FROM placed),
holder AS (SELECT member AS principal, role FROM reach WHERE member <> role
           UNION SELECT grantee, grantee FROM expanded),
priv AS (SELECT DISTINCT h.principal, e.privilege, e.object_type, e.object_name
         FROM holder h JOIN expanded e ON h.role = e.grantee),
xright AS (SELECT DISTINCT principal, object_name AS routine, object_type FROM priv
           WHERE privilege = 'EXECUTE' AND object_type IN ('function', 'procedure')),
audit AS (
  SELECT c.call_id, c.db_user, c.routine, c.called_at,
         EXISTS (SELECT 1 FROM xright x WHERE x.principal = c.db_user AND x.routine = c.routine) AS allowed
  FROM (SELECT DISTINCT call_id, lower(trim(db_user)) AS db_user, lower(trim(routine)) AS routine, called_at
        FROM routine_calls) c)"""

EFFECTIVE_PRIVILEGES_SQL = f"""
WITH {_PRIVILEGES_SQL}
SELECT * FROM priv
"""

AUDIT_CALLS_SQL = f"""
WITH {_PRIVILEGES_SQL}
SELECT * FROM audit
"""

UNAUTHORIZED_CALLS_DAILY_SQL = f"""
WITH {_PRIVILEGES_SQL}
SELECT CAST(called_at AS DATE) AS date, db_user, count(DISTINCT call_id) AS n_calls,
       count(DISTINCT routine) AS routines
FROM audit WHERE NOT allowed GROUP BY 1, 2
"""

UNUSED_EXECUTE_RIGHTS_SQL = f"""
WITH {_PRIVILEGES_SQL},
role_name AS (SELECT DISTINCT object_name AS name FROM g WHERE privilege = 'MEMBER')
SELECT principal AS login, routine, object_type FROM xright
WHERE principal NOT IN (SELECT name FROM role_name)
  AND NOT EXISTS (SELECT 1 FROM routine_calls c
                  WHERE lower(trim(c.db_user)) = xright.principal AND lower(trim(c.routine)) = xright.routine)
"""

STALE_LOGINS_SQL = """
WITH g AS (SELECT DISTINCT lower(trim(grantee)) AS grantee, upper(trim(privilege)) AS privilege,
                  lower(trim(object_type)) AS object_type, lower(trim(object_schema)) AS object_schema,
                  lower(trim(object_name)) AS object_name, lower(trim(grantor)) AS grantor, with_grant_option
           FROM access_grants),
role_name AS (SELECT DISTINCT object_name AS name FROM g WHERE privilege = 'MEMBER'),
login AS (SELECT grantee AS login, count(*) AS n_grants FROM g WHERE privilege <> 'OWNER'
          AND grantee NOT IN (SELECT name FROM role_name) GROUP BY 1),
person AS (SELECT lower(trim(username)) AS login, bool_or(active = 1) AS active FROM staff GROUP BY 1)
SELECT l.login, CASE WHEN p.active IS NULL THEN 'no_staff' ELSE 'inactive_staff' END AS reason, n_grants
FROM login l LEFT JOIN person p ON l.login = p.login
WHERE NOT coalesce(p.active, false)
"""

STREAMING_UNAUTHORIZED_CALLS_SQL = f"""
WITH {_PRIVILEGES_SQL}
SELECT call_id, db_user, routine, called_at FROM audit WHERE NOT allowed
"""
