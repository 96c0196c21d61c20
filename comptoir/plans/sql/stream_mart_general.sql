-- Uses: mart_general
FROM mart_general
