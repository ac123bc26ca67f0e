"""DuckDB SQL fragments that type the raw tables the same way as the library.

They are building blocks of the ``*_SQL`` statements that state each
report's result independently of Spark.
"""

# Clickstream with the first 19 characters of event_time as wall-clock time
# and the price as decimal text; other text as stored.
SHOP_EVENTS_TYPED_SQL = r"""
SELECT t.*, CAST(event_time AS DATE) AS event_date FROM (
  SELECT
    CASE WHEN regexp_full_match(substr(event_time, 1, 19), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S') END AS event_time,
    event_type, product_id, category_id, category_code, brand,
    CASE WHEN regexp_full_match(price, '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*')
         THEN CAST(regexp_replace(price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price,
    user_id, user_session
  FROM shop_events) t
"""

# Sales lines: quantities and prices as decimal text, units_int the integer part.
ORDER_LINES_TYPED_SQL = r"""
SELECT
  sale_ord_id,
  CASE WHEN regexp_full_match(regexp_replace(sale_ord_tm, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
       THEN try_strptime(regexp_replace(sale_ord_tm, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S') END AS sale_ord_tm,
  item_sku_id, item_name, brandname,
  CASE WHEN regexp_full_match(sale_qtty, '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*')
       THEN CAST(regexp_replace(sale_qtty, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS sale_qtty,
  CASE WHEN regexp_full_match(sale_qtty, '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*')
       THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(sale_qtty, '^\s+|\s+$', '', 'g') AS DECIMAL(38,18))) AS INTEGER) END AS units_int,
  CASE WHEN regexp_full_match(before_prefr_unit_price, '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*')
       THEN CAST(regexp_replace(before_prefr_unit_price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS before_prefr_unit_price,
  CASE WHEN regexp_full_match(after_prefr_unit_price, '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*')
       THEN CAST(regexp_replace(after_prefr_unit_price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS after_prefr_unit_price,
  user_site_province_id, user_site_city_id
FROM order_lines
"""

# Payments with numeric columns parsed; integer columns take the integer part.
PAYMENTS_TYPED_SQL = r"""
SELECT
  Transaction_ID AS transaction_id, Customer_ID AS customer_id,
  CASE WHEN regexp_full_match(Transaction_Amount, '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*')
       THEN CAST(regexp_replace(Transaction_Amount, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS transaction_amount,
  CASE WHEN regexp_full_match(regexp_replace(Transaction_Date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
       THEN try_strptime(regexp_replace(Transaction_Date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S') END AS transaction_date,
  Payment_Method AS payment_method, Product_Category AS product_category,
  CASE WHEN regexp_full_match(Quantity, '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*')
       THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(Quantity, '^\s+|\s+$', '', 'g') AS DECIMAL(38,18))) AS INTEGER) END AS quantity,
  CASE WHEN regexp_full_match(Customer_Age, '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*')
       THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(Customer_Age, '^\s+|\s+$', '', 'g') AS DECIMAL(38,18))) AS INTEGER) END AS customer_age,
  Customer_Location AS customer_location, Device_Used AS device_used, IP_Address AS ip_address,
  Shipping_Address AS shipping_address, Billing_Address AS billing_address,
  CASE WHEN regexp_full_match(Is_Fraudulent, '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*')
       THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(Is_Fraudulent, '^\s+|\s+$', '', 'g') AS DECIMAL(38,18))) AS INTEGER) END AS is_fraudulent,
  CASE WHEN regexp_full_match(Account_Age_Days, '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*')
       THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(Account_Age_Days, '^\s+|\s+$', '', 'g') AS DECIMAL(38,18))) AS INTEGER) END AS account_age_days,
  CASE WHEN regexp_full_match(Transaction_Hour, '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*')
       THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(Transaction_Hour, '^\s+|\s+$', '', 'g') AS DECIMAL(38,18))) AS INTEGER) END AS transaction_hour
FROM payments
"""
