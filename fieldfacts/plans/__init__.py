"""The jobs. Each public function takes ``(spark, base)``, where ``base`` is the folder
holding the landed tables, and returns the job's result as a lazy DataFrame."""
