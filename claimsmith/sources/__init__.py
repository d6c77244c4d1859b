"""Where data comes from: raw feed tables, the CSV landing zone and CSV file streams."""
