SELECT * FROM $logs WHERE "timestamp" BETWEEN TIMESTAMP '2025-06-05 12:30:00' AND TIMESTAMP '2025-06-11 12:30:00'
