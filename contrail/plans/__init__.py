"""The flight ETL (bronze, silver, gold) and the flight reports."""
