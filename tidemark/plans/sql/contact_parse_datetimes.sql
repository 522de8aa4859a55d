WITH cells AS (
  UNPIVOT (SELECT "Birthdate", "ScheduledResumeDateTime", "CreatedDate", "LastModifiedDate", "SystemModstamp", "LastActivityDate", "LastCURequestDate", "LastCUUpdateDate", "LastViewedDate", "LastReferencedDate", "EmailBouncedDate", "FirstCallDateTime", "FirstEmailDateTime", "pi__Pardot_Last_Scored_At__c", "pi__conversion_date__c", "pi__created_date__c", "pi__first_activity__c", "pi__last_activity__c", "Last_Funded__c", "Last_Reassign_Date__c", "Last_Refresh_Date__c", "Last_Submission__c", "Ownership_Lock_Date__c", "nvb_Last_Email_Check__c", "Broker_Approved_Date__c", "Last_Connect__c", "Last_Score_Calculation_Date__c", "Follow_Up_Date__c" FROM contact_export) ON "Birthdate", "ScheduledResumeDateTime", "CreatedDate", "LastModifiedDate", "SystemModstamp", "LastActivityDate", "LastCURequestDate", "LastCUUpdateDate", "LastViewedDate", "LastReferencedDate", "EmailBouncedDate", "FirstCallDateTime", "FirstEmailDateTime", "pi__Pardot_Last_Scored_At__c", "pi__conversion_date__c", "pi__created_date__c", "pi__first_activity__c", "pi__last_activity__c", "Last_Funded__c", "Last_Reassign_Date__c", "Last_Refresh_Date__c", "Last_Submission__c", "Ownership_Lock_Date__c", "nvb_Last_Email_Check__c", "Broker_Approved_Date__c", "Last_Connect__c", "Last_Score_Calculation_Date__c", "Follow_Up_Date__c" INTO NAME "column" VALUE value
)
SELECT "column", value, (CASE WHEN substr(value, 1, 4) = '0000' THEN NULL WHEN regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(value, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(value, '%Y-%m-%d') END) IS NOT NULL AS ok, CASE WHEN substr(value, 1, 4) = '0000' THEN NULL WHEN regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(value, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(value, '%Y-%m-%d') END AS parsed
FROM (SELECT DISTINCT "column", value FROM cells WHERE value IS NOT NULL AND value <> '')
