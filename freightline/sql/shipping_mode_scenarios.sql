-- Cost and speed factors per shipping mode.
SELECT * FROM (VALUES ('Standard Class', 1.0, 1.0), ('Second Class', 1.2, 1.1), ('First Class', 1.5, 1.3),
                      ('Same Day', 2.0, 1.5)) t(Scenario_Mode, Cost_Factor, Speed_Factor)
