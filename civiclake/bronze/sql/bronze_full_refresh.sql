-- uses: loadable_records
SELECT * FROM loadable_records WHERE created_date >= TIMESTAMP '2020-01-01'
