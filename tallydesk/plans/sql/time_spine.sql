SELECT DATE '2020-01-01' + day_no::INTEGER AS date_day FROM range(4018) days(day_no)
