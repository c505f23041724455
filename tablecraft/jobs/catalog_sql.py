"""DuckDB reference queries for the jobs in ``catalog``."""

from tablecraft.operators.catalog_dumps import STATISTICS

_STATS_COLUMNS_SQL = ", ".join(f"""
    '{label}' AS stats_{name}_label, '{description}' AS stats_{name}_description,
    {name} AS stats_{name}_value, ({name} IS NOT NULL)::INT AS stats_{name}_include
    """ for name, (label, description) in STATISTICS.items())

DOCUMENT_SCHEMAS = f"""
    SELECT trim(table_catalog, ' ') AS table_database, table_schema,
           trim(table_name, ' ') AS table_name,
           if(table_type = 'VIEW', 'view', 'table') AS table_type, table_text AS table_comment,
           table_definer AS table_owner, {_STATS_COLUMNS_SQL},
           lower(trim(column_name, ' ')) AS column_name, c.ordinal_position AS column_index,
           c.data_type AS column_type, NULL::VARCHAR AS column_comment,
           trim(system_column_name, ' ') AS system_column_name
    FROM sys_columns c
    JOIN info_columns USING (table_schema, table_name, column_name)
    JOIN info_tables USING (table_schema, table_name, table_catalog)
    JOIN sys_tables USING (table_schema, table_name)
    WHERE table_schema IN ('FINANCE', 'MARTS')
        AND (table_type = 'VIEW' OR contains(table_type, 'TABLE'))
"""

FIND_LEFTOVERS = """
    WITH work AS (
        SELECT table_schema, table_name, unnest(CASE
            WHEN ends_with(table_name[2:], '__BACKUP')
                THEN {'kind': 'backup', 'target_name': table_name[:-9]}
            WHEN ends_with(table_name[2:], '__TMP')
                THEN {'kind': 'rebuild', 'target_name': table_name[:-6]}
            WHEN starts_with(table_name[:-2], 'TMP__')
                THEN {'kind': 'staging', 'target_name': table_name[6:]}
        END)
        FROM info_tables
    )
    SELECT work.*, t.table_name IS NOT NULL AS target_exists,
           if(kind = 'backup' AND NOT target_exists, 'restore', 'drop') AS advice
    FROM work
    LEFT JOIN info_tables t ON t.table_schema = work.table_schema AND t.table_name = target_name
    WHERE kind IS NOT NULL
"""

PENDING_COLUMN_CHANGES = """
    WITH typed AS (
        SELECT table_schema, table_name, column_name, lower(trim(data_type, ' ')) AS base,
               if(base IN ('char', 'nchar', 'varchar', 'nvarchar'), character_maximum_length, NULL)
                   AS width,
               if(base = 'decimal', numeric_precision || ',' || numeric_scale, width::TEXT) AS size,
               coalesce(base || '(' || size || ')', base) AS declared
        FROM info_columns
    ),
    s AS (
        SELECT * REPLACE (table_name[6:] AS table_name) FROM typed
        WHERE starts_with(table_name, 'TMP__')
    )
    SELECT table_schema, table_name, column_name,
           CASE WHEN t.base IS NULL THEN 'added' WHEN s.base IS NULL THEN 'removed'
                WHEN t.width IS NOT NULL AND s.width IS NOT NULL
                    THEN if(s.width > t.width, 'widened', NULL)
                WHEN t.declared != s.declared THEN 'retyped' END AS change_kind,
           t.declared AS target_type, s.declared AS staged_type
    FROM (FROM typed SEMI JOIN s USING (table_schema, table_name)) t
    FULL JOIN (FROM s SEMI JOIN typed USING (table_schema, table_name)) s
        USING (table_schema, table_name, column_name)
    WHERE change_kind IS NOT NULL
"""


def _build_dependent_views_sql(relations_sql: str) -> str:
    return f"""
        WITH RECURSIVE found(table_schema, table_name, view_schema, view_name, distance)
        USING KEY (table_schema, table_name, view_schema, view_name) AS (
            SELECT *, *, 0 FROM ({relations_sql})
            UNION ALL
            FROM (
                SELECT table_schema, table_name, d.view_schema, d.view_name, distance + 1
                FROM found f
                JOIN view_deps d ON d.object_schema = f.view_schema AND d.object_name = f.view_name
            )
            ANTI JOIN recurring.found USING (table_schema, table_name, view_schema, view_name)
        )
        FROM found WHERE distance > 0
    """


VIEWS_AT_RISK = _build_dependent_views_sql(
    "SELECT table_schema, table_name FROM info_tables WHERE contains(table_type, 'TABLE')"
)

_MISSING_RELATIONS_SQL = """
    SELECT object_schema, object_name FROM view_deps
    EXCEPT SELECT table_schema, table_name FROM info_tables
    EXCEPT SELECT view_schema, view_name FROM view_deps
"""

FIND_BROKEN_VIEWS = f"""
    SELECT view_schema, view_name,
           table_schema AS missing_schema, table_name AS missing_name, distance
    FROM ({_build_dependent_views_sql(_MISSING_RELATIONS_SQL)})
    WINDOW each_view AS (PARTITION BY view_schema, view_name)
    QUALIFY row_number() OVER (each_view ORDER BY distance, table_schema, table_name) = 1
"""

PLAN_GRANTS = """
    WITH wanted AS (
        SELECT if(quoted, trim(table_schema, ' '), upper(trim(table_schema, ' '))) AS table_schema,
               if(quoted, trim(table_name, ' '), upper(trim(table_name, ' '))) AS table_name,
               upper(trim(privilege_type, ' ')) AS privilege_type,
               upper(trim(grantee, ' ')) AS grantee
        FROM grant_settings
    ),
    held AS (
        FROM (
            SELECT trim(table_schema, ' ') AS table_schema, trim(table_name, ' ') AS table_name,
                   upper(trim(privilege_type, ' ')), upper(trim(grantee, ' ')) AS holder
            FROM sys_privileges
        ) SEMI JOIN wanted USING (table_schema, table_name)
        WHERE holder != 'LOADER'
    )
    FROM (
        SELECT *, 'grant' AS change_kind FROM (FROM wanted EXCEPT FROM held)
        UNION ALL SELECT *, 'revoke' FROM (FROM held EXCEPT FROM wanted)
    )
    WHERE privilege_type != '' AND grantee != ''
"""
