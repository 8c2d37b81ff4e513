"""Jobs: loading reports into tables, publishing versions, reports and checks."""
