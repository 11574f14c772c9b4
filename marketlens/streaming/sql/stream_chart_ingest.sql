SELECT * FROM $load_chart_feed
