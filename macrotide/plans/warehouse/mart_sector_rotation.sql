SELECT * FROM sector_performance
