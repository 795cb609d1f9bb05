SELECT platce_id, sales_channel, NULL::VARCHAR AS legacy_code FROM detail_new
