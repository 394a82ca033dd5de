SELECT DISTINCT * FROM markets WHERE protocol IN ('aave', 'compound', 'dolomite', 'fluid', 'silo')
