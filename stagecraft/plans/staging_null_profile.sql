SELECT 'tweet_data' AS table_name, 'date' AS column_name, count(*) AS rows, count(*) - count(date) AS nulls FROM tweet_data
UNION ALL
SELECT 'tweet_data' AS table_name, 'username' AS column_name, count(*) AS rows, count(*) - count(username) AS nulls FROM tweet_data
UNION ALL
SELECT 'tweet_data' AS table_name, 'tweet' AS column_name, count(*) AS rows, count(*) - count(tweet) AS nulls FROM tweet_data
UNION ALL
SELECT 'warehouse_temperature' AS table_name, 'id' AS column_name, count(*) AS rows, count(*) - count(id) AS nulls FROM warehouse_temperature
UNION ALL
SELECT 'warehouse_temperature' AS table_name, 'room_id' AS column_name, count(*) AS rows, count(*) - count(room_id) AS nulls FROM warehouse_temperature
UNION ALL
SELECT 'warehouse_temperature' AS table_name, 'noted_date' AS column_name, count(*) AS rows, count(*) - count(noted_date) AS nulls FROM warehouse_temperature
UNION ALL
SELECT 'warehouse_temperature' AS table_name, 'temp' AS column_name, count(*) AS rows, count(*) - count(temp) AS nulls FROM warehouse_temperature
UNION ALL
SELECT 'warehouse_temperature' AS table_name, 'in_out' AS column_name, count(*) AS rows, count(*) - count(in_out) AS nulls FROM warehouse_temperature
UNION ALL
SELECT 'financial_statement' AS table_name, 'nama' AS column_name, count(*) AS rows, count(*) - count(nama) AS nulls FROM financial_statement
UNION ALL
SELECT 'financial_statement' AS table_name, 'kegiatan_usaha' AS column_name, count(*) AS rows, count(*) - count(kegiatan_usaha) AS nulls FROM financial_statement
UNION ALL
SELECT 'financial_statement' AS table_name, 'lokasi' AS column_name, count(*) AS rows, count(*) - count(lokasi) AS nulls FROM financial_statement
UNION ALL
SELECT 'financial_statement' AS table_name, 'tahun_komersil' AS column_name, count(*) AS rows, count(*) - count(tahun_komersil) AS nulls FROM financial_statement
UNION ALL
SELECT 'financial_statement' AS table_name, 'status_operasi' AS column_name, count(*) AS rows, count(*) - count(status_operasi) AS nulls FROM financial_statement
UNION ALL
SELECT 'financial_statement' AS table_name, 'jumlah_aset' AS column_name, count(*) AS rows, count(*) - count(jumlah_aset) AS nulls FROM financial_statement
UNION ALL
SELECT 'financial_statement' AS table_name, 'satuan' AS column_name, count(*) AS rows, count(*) - count(satuan) AS nulls FROM financial_statement
UNION ALL
SELECT 'financial_statement' AS table_name, 'mata_uang' AS column_name, count(*) AS rows, count(*) - count(mata_uang) AS nulls FROM financial_statement
UNION ALL
SELECT 'financial_statement' AS table_name, 'persentase' AS column_name, count(*) AS rows, count(*) - count(persentase) AS nulls FROM financial_statement
