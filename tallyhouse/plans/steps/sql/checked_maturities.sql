SELECT source_file_name, file_row_number, security_type, maturity_date, passes['MISSING_MATURITY_DATE_FOR_BOND']
    AS passed
FROM judged_securities
