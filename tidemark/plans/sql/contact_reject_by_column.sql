WITH numbered AS (SELECT row_number() OVER () AS rid, * FROM contact_export),
cells AS (
  UNPIVOT (SELECT rid, Id AS row_id, "IsDeleted", "HasOptedOutOfEmail", "HasOptedOutOfFax", "DoNotCall", "IsEmailBounced", "pi__Needs_Score_Synced__c", "pi__pardot_hard_bounced__c", "Do_Not_Email__c", "Capitalization_Issue__c", "Dialpad__IsCreatedFromDialpad__c", "Powerdial__c", "OtherLatitude", "OtherLongitude", "MailingLatitude", "MailingLongitude", "pi__score__c", "Loan_Submissions_All_Time__c", "Submissions_Last_30__c", "Modex_12_Months_Average_Monthly__c", "Modex_12_Months_Average__c", "Modex_12_Months_Count__c", "Modex_12_Months_Sum__c", "Modex_Score__c", "Funded_Last_365__c", "Connects__c", "Non_QM_Avg_Loan_Last_12__c", "Non_QM_Percent_of_Total__c", "Non_QM_Units_Last_12__c", "Non_QM_Volume_Last_12__c", "Lexi_Score_Number__c", "Submissions_Last_365__c", "Volume_Rank_LO__c", "Volume_Score_Loan_Originator__c", "Volume_Last_365__c", "Dialpad__TotalNumberOfTimesDialed__c", "Distance__c", "Top_Lender_Volume__c", "Pull_Through__c", "epbLexiScore__c", "Total_Funded__c", "Total_Funded_Units__c", "Total_Submissions__c", "Knowledge_Rating__c", "Preparedness_Rating__c", "Responsiveness_Rating__c", "Birthdate", "ScheduledResumeDateTime", "CreatedDate", "LastModifiedDate", "SystemModstamp", "LastActivityDate", "LastCURequestDate", "LastCUUpdateDate", "LastViewedDate", "LastReferencedDate", "EmailBouncedDate", "FirstCallDateTime", "FirstEmailDateTime", "pi__Pardot_Last_Scored_At__c", "pi__conversion_date__c", "pi__created_date__c", "pi__first_activity__c", "pi__last_activity__c", "Last_Funded__c", "Last_Reassign_Date__c", "Last_Refresh_Date__c", "Last_Submission__c", "Ownership_Lock_Date__c", "nvb_Last_Email_Check__c", "Broker_Approved_Date__c", "Last_Connect__c", "Last_Score_Calculation_Date__c", "Follow_Up_Date__c", "ActiveTrackerCount" FROM numbered) ON "IsDeleted", "HasOptedOutOfEmail", "HasOptedOutOfFax", "DoNotCall", "IsEmailBounced", "pi__Needs_Score_Synced__c", "pi__pardot_hard_bounced__c", "Do_Not_Email__c", "Capitalization_Issue__c", "Dialpad__IsCreatedFromDialpad__c", "Powerdial__c", "OtherLatitude", "OtherLongitude", "MailingLatitude", "MailingLongitude", "pi__score__c", "Loan_Submissions_All_Time__c", "Submissions_Last_30__c", "Modex_12_Months_Average_Monthly__c", "Modex_12_Months_Average__c", "Modex_12_Months_Count__c", "Modex_12_Months_Sum__c", "Modex_Score__c", "Funded_Last_365__c", "Connects__c", "Non_QM_Avg_Loan_Last_12__c", "Non_QM_Percent_of_Total__c", "Non_QM_Units_Last_12__c", "Non_QM_Volume_Last_12__c", "Lexi_Score_Number__c", "Submissions_Last_365__c", "Volume_Rank_LO__c", "Volume_Score_Loan_Originator__c", "Volume_Last_365__c", "Dialpad__TotalNumberOfTimesDialed__c", "Distance__c", "Top_Lender_Volume__c", "Pull_Through__c", "epbLexiScore__c", "Total_Funded__c", "Total_Funded_Units__c", "Total_Submissions__c", "Knowledge_Rating__c", "Preparedness_Rating__c", "Responsiveness_Rating__c", "Birthdate", "ScheduledResumeDateTime", "CreatedDate", "LastModifiedDate", "SystemModstamp", "LastActivityDate", "LastCURequestDate", "LastCUUpdateDate", "LastViewedDate", "LastReferencedDate", "EmailBouncedDate", "FirstCallDateTime", "FirstEmailDateTime", "pi__Pardot_Last_Scored_At__c", "pi__conversion_date__c", "pi__created_date__c", "pi__first_activity__c", "pi__last_activity__c", "Last_Funded__c", "Last_Reassign_Date__c", "Last_Refresh_Date__c", "Last_Submission__c", "Ownership_Lock_Date__c", "nvb_Last_Email_Check__c", "Broker_Approved_Date__c", "Last_Connect__c", "Last_Score_Calculation_Date__c", "Follow_Up_Date__c", "ActiveTrackerCount" INTO NAME "column" VALUE value
),
typed AS (SELECT *, CASE WHEN "column" IN ('IsDeleted', 'HasOptedOutOfEmail', 'HasOptedOutOfFax', 'DoNotCall', 'IsEmailBounced', 'pi__Needs_Score_Synced__c', 'pi__pardot_hard_bounced__c', 'Do_Not_Email__c', 'Capitalization_Issue__c', 'Dialpad__IsCreatedFromDialpad__c', 'Powerdial__c') THEN 'Boolean' WHEN "column" IN ('OtherLatitude', 'OtherLongitude', 'MailingLatitude', 'MailingLongitude', 'pi__score__c', 'Loan_Submissions_All_Time__c', 'Submissions_Last_30__c', 'Modex_12_Months_Average_Monthly__c', 'Modex_12_Months_Average__c', 'Modex_12_Months_Count__c', 'Modex_12_Months_Sum__c', 'Modex_Score__c', 'Funded_Last_365__c', 'Connects__c', 'Non_QM_Avg_Loan_Last_12__c', 'Non_QM_Percent_of_Total__c', 'Non_QM_Units_Last_12__c', 'Non_QM_Volume_Last_12__c', 'Lexi_Score_Number__c', 'Submissions_Last_365__c', 'Volume_Rank_LO__c', 'Volume_Score_Loan_Originator__c', 'Volume_Last_365__c', 'Dialpad__TotalNumberOfTimesDialed__c', 'Distance__c', 'Top_Lender_Volume__c', 'Pull_Through__c', 'epbLexiScore__c', 'Total_Funded__c', 'Total_Funded_Units__c', 'Total_Submissions__c', 'Knowledge_Rating__c', 'Preparedness_Rating__c', 'Responsiveness_Rating__c') THEN 'Double' WHEN "column" IN ('Birthdate', 'ScheduledResumeDateTime', 'CreatedDate', 'LastModifiedDate', 'SystemModstamp', 'LastActivityDate', 'LastCURequestDate', 'LastCUUpdateDate', 'LastViewedDate', 'LastReferencedDate', 'EmailBouncedDate', 'FirstCallDateTime', 'FirstEmailDateTime', 'pi__Pardot_Last_Scored_At__c', 'pi__conversion_date__c', 'pi__created_date__c', 'pi__first_activity__c', 'pi__last_activity__c', 'Last_Funded__c', 'Last_Reassign_Date__c', 'Last_Refresh_Date__c', 'Last_Submission__c', 'Ownership_Lock_Date__c', 'nvb_Last_Email_Check__c', 'Broker_Approved_Date__c', 'Last_Connect__c', 'Last_Score_Calculation_Date__c', 'Follow_Up_Date__c') THEN 'DateTime' WHEN "column" IN ('ActiveTrackerCount') THEN 'Int32' END AS kind FROM cells WHERE value IS NOT NULL AND value <> ''),
failures AS (
  SELECT rid, nullif(row_id, '') AS Id, "column", value, kind,
    'Failed to convert ''' || value || ''' to ' || kind || ' for column ''' || "column" || '''.' AS message
  FROM typed WHERE NOT (CASE WHEN kind = 'Boolean' THEN CAST((CASE WHEN lower(trim(value)) = 'true' THEN true WHEN lower(trim(value)) = 'false' THEN false WHEN value = '1' THEN true WHEN value = '0' THEN false END) IS NOT NULL AS BOOLEAN) WHEN kind = 'Double' THEN CAST((CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+(,[0-9]+)*(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(replace(trim(value), ',', '') AS DOUBLE)) THEN TRY_CAST(replace(trim(value), ',', '') AS DOUBLE) END) IS NOT NULL AS BOOLEAN) WHEN kind = 'DateTime' THEN CAST((CASE WHEN substr(value, 1, 4) = '0000' THEN NULL WHEN regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(value, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(value, '%Y-%m-%d') END) IS NOT NULL AS BOOLEAN) WHEN kind = 'Int32' THEN CAST((CASE WHEN regexp_full_match(trim(value), '[+-]?[0-9]+') THEN TRY_CAST(trim(value) AS INTEGER) END) IS NOT NULL AS BOOLEAN) END)
)
SELECT "column", kind AS target_type, count(*) AS failed_cells, count(DISTINCT value) AS distinct_values
FROM failures GROUP BY "column", kind
