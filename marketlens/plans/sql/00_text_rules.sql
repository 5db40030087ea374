-- Rules for reading raw text. Spark puts the body of such a function into each statement that calls it.
CREATE OR REPLACE TEMPORARY FUNCTION sqlpath_strip(value STRING) RETURNS STRING
RETURN btrim(value, '\t\n\u000B\u000C\r \u0085\u00A0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200A\u2028\u2029\u202F\u205F\u3000');

CREATE OR REPLACE TEMPORARY FUNCTION sqlpath_time(value STRING) RETURNS TIMESTAMP_NTZ
RETURN CASE WHEN value RLIKE r'\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z' THEN try_cast(value AS TIMESTAMP_NTZ) END;

CREATE OR REPLACE TEMPORARY FUNCTION sqlpath_money(value STRING) RETURNS DECIMAL(18,2)
RETURN coalesce(CASE WHEN value RLIKE r'\A[+-]?\d+(\.\d+)?\z'
  THEN try_cast(round(try_cast(regexp_replace(value, r'(\.\d{3})\d+', '$1') AS DECIMAL(38,3)), 2) AS DECIMAL(18,2)) END, 0);

CREATE OR REPLACE TEMPORARY FUNCTION sqlpath_whole(value STRING) RETURNS INT
RETURN CASE WHEN value RLIKE r'\A[+-]?\d+(\.\d+)?\z' THEN try_cast(split_part(value, '.', 1) AS INT) END;
