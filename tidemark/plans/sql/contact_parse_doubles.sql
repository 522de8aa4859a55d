WITH cells AS (
  UNPIVOT (SELECT "OtherLatitude", "OtherLongitude", "MailingLatitude", "MailingLongitude", "pi__score__c", "Loan_Submissions_All_Time__c", "Submissions_Last_30__c", "Modex_12_Months_Average_Monthly__c", "Modex_12_Months_Average__c", "Modex_12_Months_Count__c", "Modex_12_Months_Sum__c", "Modex_Score__c", "Funded_Last_365__c", "Connects__c", "Non_QM_Avg_Loan_Last_12__c", "Non_QM_Percent_of_Total__c", "Non_QM_Units_Last_12__c", "Non_QM_Volume_Last_12__c", "Lexi_Score_Number__c", "Submissions_Last_365__c", "Volume_Rank_LO__c", "Volume_Score_Loan_Originator__c", "Volume_Last_365__c", "Dialpad__TotalNumberOfTimesDialed__c", "Distance__c", "Top_Lender_Volume__c", "Pull_Through__c", "epbLexiScore__c", "Total_Funded__c", "Total_Funded_Units__c", "Total_Submissions__c", "Knowledge_Rating__c", "Preparedness_Rating__c", "Responsiveness_Rating__c" FROM contact_export) ON "OtherLatitude", "OtherLongitude", "MailingLatitude", "MailingLongitude", "pi__score__c", "Loan_Submissions_All_Time__c", "Submissions_Last_30__c", "Modex_12_Months_Average_Monthly__c", "Modex_12_Months_Average__c", "Modex_12_Months_Count__c", "Modex_12_Months_Sum__c", "Modex_Score__c", "Funded_Last_365__c", "Connects__c", "Non_QM_Avg_Loan_Last_12__c", "Non_QM_Percent_of_Total__c", "Non_QM_Units_Last_12__c", "Non_QM_Volume_Last_12__c", "Lexi_Score_Number__c", "Submissions_Last_365__c", "Volume_Rank_LO__c", "Volume_Score_Loan_Originator__c", "Volume_Last_365__c", "Dialpad__TotalNumberOfTimesDialed__c", "Distance__c", "Top_Lender_Volume__c", "Pull_Through__c", "epbLexiScore__c", "Total_Funded__c", "Total_Funded_Units__c", "Total_Submissions__c", "Knowledge_Rating__c", "Preparedness_Rating__c", "Responsiveness_Rating__c" INTO NAME "column" VALUE value
)
SELECT "column", value, (CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+(,[0-9]+)*(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(replace(trim(value), ',', '') AS DOUBLE)) THEN TRY_CAST(replace(trim(value), ',', '') AS DOUBLE) END) IS NOT NULL AS ok, CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+(,[0-9]+)*(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(replace(trim(value), ',', '') AS DOUBLE)) THEN TRY_CAST(replace(trim(value), ',', '') AS DOUBLE) END AS parsed
FROM (SELECT DISTINCT "column", value FROM cells WHERE value IS NOT NULL AND value <> '')
