-- Writing the details as CSV and reading them back returns them unchanged.
SELECT * FROM flight_details
